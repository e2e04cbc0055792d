import os

from menuscope.sources import scraped_csv, store


def test_csv_round_trip_with_quoted_newlines(spark):
    """Made-up rows: a newline inside quotes and doubled quotes."""
    folder = store.table_location(spark, "csv_round_trip")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "data.csv")
    with open(path, "w") as f:
        f.write('id,name\n1,"two\nlines"\n2,"say ""hi"""\n')
    good = scraped_csv.csv_scan(spark, path)
    rows = sorted(tuple(r) for r in good.collect())
    assert rows == [(1, "two\nlines"), (2, 'say "hi"')]
    assert scraped_csv.csv_scan(spark, path, multi_line=False).count() == 3
    schema = [tuple(r) for r in scraped_csv.inferred_schema(good).collect()]
    assert schema == [(1, "id", "int"), (2, "name", "string")]
