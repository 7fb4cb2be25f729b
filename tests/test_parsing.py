import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from batchflow.functions import batchid, parsing


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_timestamp_layouts_in_priority_order(spark):
    values = [
        "31-12-2020 10:11:12", "2020-12-31T10:11:12", "2020-12-31", "2020/12/31", "12-31-2020",
        "2020.12.31 10:11:12", "2020-12-31 10:11:12.123",
        "2020-12-31 10:11:12", "2020-1-5", " 2020-12-31", "junk", None, "", "31-02-2024 00:00:00",
    ]
    got = _one(spark, values, parsing.parse_timestamp)
    assert got[0] == dt.datetime(2020, 12, 31, 10, 11, 12)
    assert got[1] == dt.datetime(2020, 12, 31, 10, 11, 12)
    assert got[2:5] == [dt.datetime(2020, 12, 31)] * 3
    assert got[5] == dt.datetime(2020, 12, 31, 10, 11, 12)
    assert got[6] == dt.datetime(2020, 12, 31, 10, 11, 12, 123000)
    assert got[7:] == [None] * 7


def test_date_drops_time(spark):
    assert _one(spark, ["31-12-2020 10:11:12", "12-31-2020", "N/A"], parsing.parse_date) == [
        dt.date(2020, 12, 31), dt.date(2020, 12, 31), None]


def test_decimal_text_rules(spark):
    values = [" 12.345 ", "-5", "+1.005", "1,234.00", "$5", "NULL", "", "5.", ".5", None]
    got = _one(spark, values, lambda c: parsing.parse_decimal(c))
    assert got == [Decimal("12.35"), Decimal("-5.00"), Decimal("1.01"), None, None, None, None, None, None, None]


def test_integer_text_rules(spark):
    got = _one(spark, [" 7 ", "-3", "2147483648", "1.0", "x"], lambda c: parsing.parse_integer(c))
    assert got == [7, -3, None, None, None]


def test_trim_keeps_tabs(spark):
    assert _one(spark, ["  a\t ", "\tb"], parsing.trim_spaces) == ["a\t", "\tb"]


def test_standardize_literal_cases(spark):
    rows = [("2024", "3", "7", "5"), ("2024", "12", "31", "23"), ("2024", None, "7", "5"), ("2024", "13", "1", "1"),
            ("2024", "04", "31", "1")]
    df = spark.createDataFrame(rows, "year string, month string, day string, hour string")
    incr = [r.src_batch_id for r in batchid.standardize(df, "incr").collect()]
    hist = [r.src_batch_id for r in batchid.standardize(df, "hist").collect()]
    assert incr == [2024030705, 2024123123, None, None, None]
    assert hist == [2024030799, 2024123199, None, None, None]
    reasons = [r[0] for r in df.select(batchid.reject_reason("incr")).collect()]
    assert reasons == [None, None, "missing_part", "invalid_date", "invalid_date"]


def test_lookback_bound():
    assert batchid.lookback_lower_bound(2024061512, "incr") == 2022010100
    assert batchid.lookback_lower_bound(2024061512, "hist") == 2024061512
