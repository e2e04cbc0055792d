"""Tokenising scraped CSV text. The file contents below are made up for the test."""

from menuscope.sources import scraped_csv

HEADER = "Listing URL,Name of Restaurant,Address,Location,Cuisine,Top Dishes,Price for 2,Ratings,votes"


def files(spark, contents):
    return spark.createDataFrame(list(enumerate(contents, start=1)), "file_id bigint, content string")


def test_quoted_fields_bom_crlf_and_broken_records(spark):
    text = (
        "﻿" + HEADER + "\r\n"
        'u1,"Ravi\'s ""Best"" Cafe","12, Main Road\r\nBlock B",Centre,Cafe,Tea,300,4.1,10\r\n'
        "u2,Plain,addr,Centre,Cafe,Tea,300,4.1\r\n"  # missing last field
        'u3,Echo" Bhavan,addr,Centre,Cafe,,300,4.1,12,extra\r\n'  # extra field
        'u4,Echo" Bhavan,addr,Centre,Cafe,,300,4.1,12'  # no final line break, stray quote
    )
    tok = scraped_csv.tokenise_files(files(spark, [text]))
    good, broken = scraped_csv.map_records(tok)
    rows = {r.record_no: r for r in good.collect()}
    assert sorted(rows) == [1, 4]
    assert rows[1].url == "u1"
    assert rows[1].name == 'Ravi\'s "Best" Cafe'
    assert rows[1].address == "12, Main Road\r\nBlock B"
    assert rows[4].name == 'Echo" Bhavan'
    assert rows[4].top_dishes is None
    assert sorted((r.record_no, r.found_fields) for r in broken.collect()) == [(2, 8), (3, 10)]


def test_header_order_and_extra_column(spark):
    text = "votes,Timings,Listing URL,Name of Restaurant,Address,Location,Cuisine,Top Dishes,Price for 2,Ratings\n" \
           "7,9am,u9,N,A,L,C,D,100, 3.9\n"
    good, _ = scraped_csv.map_records(scraped_csv.tokenise_files(files(spark, [text, HEADER])))
    rows = good.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.file_id, r.record_no, r.url, r.votes, r.rating, r.price) == (1, 1, "u9", "7", " 3.9", "100")


def test_column_types(spark):
    text = "a,b,c,d,e\n1,99999999999,1.5,x,\n-2,3,NaN,4,\n"
    types = scraped_csv.column_types(scraped_csv.tokenise_files(files(spark, [text, "a,b\n"])))
    got = {(r.file_id, r.position): (r.column, r.inferred_type) for r in types.collect()}
    assert got[(1, 1)] == ("a", "int")
    assert got[(1, 2)] == ("b", "bigint")
    assert got[(1, 3)] == ("c", "double")
    assert got[(1, 4)] == ("d", "string")
    assert got[(1, 5)] == ("e", "string")
    assert got[(2, 1)] == ("a", "string") and got[(2, 2)] == ("b", "string")


def test_only_line_feeds_end_records(spark):
    text = 'a,b\r\n1\r2,"x\ry\r\nz"\r\n3,4\n5,6'
    files = spark.createDataFrame([(1, text), (2, None), (3, "a,b\r\n")], "file_id long, content string")
    rows = sorted((r.file_id, r.record_no, tuple(r.fields)) for r in scraped_csv.tokenise_files(files).collect())
    assert rows == [
        (1, 0, ("a", "b")),
        (1, 1, ("1\r2", "x\ry\r\nz")),
        (1, 2, ("3", "4")),
        (1, 3, ("5", "6")),
        (2, 0, ()),
        (3, 0, ("a", "b")),
    ]


def test_a_last_line_break_is_not_part_of_a_number(spark):
    files = spark.createDataFrame([(1, 'a,b\n"12\n",12\n')], "file_id long, content string")
    types = scraped_csv.column_types(scraped_csv.tokenise_files(files)).orderBy("position").collect()
    assert [r.inferred_type for r in types] == ["string", "int"]
