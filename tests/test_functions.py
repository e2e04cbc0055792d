import math

from pyspark.sql import functions as F

from menuscope.functions import number_label, parse_double, parse_int32, split_list, trim_spaces
from menuscope.operators.cleaning import clean_listings


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_double(spark):
    got = one_col(spark, ["1,200", "NaN", " 4.1", "Invalid", "-", None, "1e3", "Infinity", "1.5d", ".5", "+3"], parse_double)
    assert got[0] is None
    assert math.isnan(got[1])
    assert got[2] == 4.1
    assert got[3] is None and got[4] is None and got[5] is None
    assert got[6] == 1000.0
    assert got[7] is None and got[8] is None
    assert got[9] == 0.5 and got[10] == 3.0


def test_parse_double_ignores_outer_white_space(spark):
    padded = ["\t4.1 \n", "\r\n-2e3\x0b\f", " NaN\n", "4 1", "\u00a05", "5\x00", "5 \u0085", "1.5f ", " ", ""]
    got = one_col(spark, padded, parse_double)
    assert got[:2] == [4.1, -2000.0] and math.isnan(got[2]) and got[3:] == [None] * 7


def test_cleaning_reads_numbers_without_rewriting_them(spark):
    """Each number is matched once where it is kept and once where it is checked."""
    fields = ["name", "address", "location", "price", "rating"]
    rows = [("a", "b", "c", price, "4") for price in (" 5", "1e999", "NaN", "-", None)]
    clean = clean_listings(spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields)))
    assert [r.price for r in clean.orderBy("price").collect()] == [5.0, math.inf]
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and plan.count("try_cast(price") == 2


def test_parse_int32_truncates_and_nulls(spark):
    got = one_col(spark, ["3.7", "-3.7", " 12 ", "Invalid", "NaN", "99999999999", "-0.5", None, "2147483647"], parse_int32)
    assert got == [3, -3, 12, None, None, None, 0, None, 2147483647]


def test_split_keeps_padding_and_empty_pieces(spark):
    got = one_col(spark, ["a, b,,", "", None], split_list)
    assert got == [["a", " b", "", ""], [""], None]


def test_trim_only_spaces(spark):
    got = one_col(spark, ["\ta ", "  x  ", None], trim_spaces)
    assert got == ["\ta", "x", None]


def test_number_label_plain_notation(spark):
    df = spark.createDataFrame([(450.0,), (3.7,), (15.0,), (1e16,), (0.1,)], "x double")
    got = [r[0] for r in df.select(number_label("x")).collect()]
    assert got == ["450.0", "3.7", "15.0", "10000000000000000.0", "0.1"]
