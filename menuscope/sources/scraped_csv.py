"""Scraped CSV files held as text in a table, and plain CSV readers.

The scraper drops CSV files whose text lands in ``scrape_files.content``.
Splitting that text into records needs a quote-aware tokenizer (quoted
fields may span lines), which Spark's column functions cannot express, so
each file's text is tokenised by Python's standard ``csv`` reader inside
``mapInPandas``: files are spread over tasks in Arrow batches, and each file
is the unit of work. Everything after tokenising - header mapping, the field
count check, typing - is done by Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menuscope.functions.numbers import DECIMAL_OR_EXPONENT_PATTERN, INTEGER_PATTERN

# Header names of the scraped files and the columns they fill.
HEADER_TO_COLUMN = [
    ("Listing URL", "url"),
    ("Name of Restaurant", "name"),
    ("Address", "address"),
    ("Location", "location"),
    ("Cuisine", "cuisine"),
    ("Top Dishes", "top_dishes"),
    ("Price for 2", "price"),
    ("Ratings", "rating"),
    ("votes", "votes"),
]

TOKENISED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("record_no", T.IntegerType(), False),
        T.StructField("header", T.ArrayType(T.StringType()), True),
        T.StructField("fields", T.ArrayType(T.StringType()), True),
    ]
)


_RECORDS_PER_CHUNK = 10_000


def _tokenise_batches(batches):  # runs in Python workers
    import csv
    import re
    import sys

    import pandas as pd

    csv.field_size_limit(sys.maxsize)

    def table(rows):
        return pd.DataFrame(rows, columns=["file_id", "record_no", "header", "fields"])

    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            text = (content or "").removeprefix("\ufeff")
            # The csv module also ends records at a lone carriage return, so those are
            # replaced by a character that the text does not hold, and put back after.
            lone = None
            if re.search(r"\r(?!\n)", text):
                lone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
                text = re.sub(r"\r(?!\n)", lone, text)
            lines = re.findall(r"[^\n]*\n|[^\n]+", text)
            header, rows = [], []
            for record_no, record in enumerate(csv.reader(lines)):
                if lone:
                    record = [v.replace(lone, "\r") for v in record]
                if record_no == 0:
                    header = record
                # record 0 carries the header itself, so files without records still report it
                rows.append((file_id, record_no, header, [v if v != "" or record_no == 0 else None for v in record]))
                if len(rows) == _RECORDS_PER_CHUNK:
                    yield table(rows)
                    rows = []
            yield table(rows if text else [(file_id, 0, [], [])])


def tokenise_files(files: DataFrame) -> DataFrame:
    """(file_id, content) -> one row per CSV record: file_id, record_no (1-based;
    0 is the header line), the file's header and the record's fields.

    A leading byte-order mark is dropped; records end at LF or CRLF outside
    quotes; a field opening with a quote runs to its closing quote and may
    span lines, doubled quotes inside it being one quote; a quote elsewhere is
    an ordinary character; empty fields become NULL; values are not trimmed.
    """
    return files.select("file_id", "content").mapInPandas(_tokenise_batches, TOKENISED_SCHEMA)


def _field(name: str):
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.element_at(F.col("fields"), pos))


def map_records(tokenised: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tokenised records into well-formed listing records (mapped by
    header name, any column order, unknown columns ignored) and broken ones
    (field count differs from the header's)."""
    records = tokenised.where(F.col("record_no") > 0)
    well_formed = F.size("fields") == F.size("header")
    good = records.where(well_formed).select(
        "file_id", "record_no", *[_field(h).alias(c) for h, c in HEADER_TO_COLUMN]
    )
    broken = records.where(~well_formed).select(
        "file_id",
        "record_no",
        F.size("header").alias("expected_fields"),
        F.size("fields").alias("found_fields"),
        "fields",
    )
    return good, broken


def column_types(tokenised: DataFrame) -> DataFrame:
    """Per file and header position, the narrowest type every non-NULL value of
    the file's well-formed records supports: 'int' (signed 32-bit integer),
    'bigint' (64-bit), 'double' (decimal number or NaN) or 'string'. A column
    without values, or a file without records, gives 'string'. Values are
    judged as written, untrimmed."""
    headers = tokenised.where(F.col("record_no") == 0).select(
        "file_id", F.posexplode("header").alias("pos", "column")
    )
    values = (
        tokenised.where((F.col("record_no") > 0) & (F.size("fields") == F.size("header")))
        .select("file_id", F.posexplode("fields").alias("pos", "v"))
        .where(F.col("v").isNotNull())
    )
    is_integer = F.col("v").rlike(INTEGER_PATTERN)
    stats = values.groupBy("file_id", "pos").agg(
        F.bool_and(is_integer & F.col("v").try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(is_integer & F.col("v").try_cast("bigint").isNotNull()).alias("all_bigint"),
        F.bool_and(F.col("v").rlike(DECIMAL_OR_EXPONENT_PATTERN) | (F.col("v") == "NaN")).alias(
            "all_double"
        ),
    )
    inferred = (
        F.when(F.col("all_int"), "int")
        .when(F.col("all_bigint"), "bigint")
        .when(F.col("all_double"), "double")
        .otherwise("string")
    )
    return headers.join(stats, ["file_id", "pos"], "left").select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column",
        F.coalesce(inferred, F.lit("string")).alias("inferred_type"),
    )


def csv_scan(spark: SparkSession, path: str, schema=None, multi_line: bool = True, header: bool = True) -> DataFrame:
    """Read CSV files with a header. Quoted fields may span lines and hold
    doubled quotes (``multiLine`` with ``escape='"'``); pass ``multi_line=False``
    for files without such fields, which lets Spark split large files across
    tasks. Give ``schema`` to skip the inference pass; without it every column
    type is inferred from the data."""
    reader = spark.read.option("header", header).option("multiLine", multi_line).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def inferred_schema(df: DataFrame) -> DataFrame:
    """A DataFrame's schema as a table: (position, column, type)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string")


def inline_rows(spark: SparkSession, rows, names) -> DataFrame:
    """A small table from literal rows, such as new rows to score."""
    return spark.createDataFrame(list(rows), list(names))
