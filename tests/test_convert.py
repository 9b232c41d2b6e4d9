"""Cell conversions: blanks, text length, integers, decimal commas, decimals, dates, bits."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightdesk.functions.convert import convert, convertible, text_key, to_text


def one(spark, value, dtype, length=255):
    df = spark.createDataFrame([(value,)], "c string")
    return df.select(convert(F.col("c"), dtype, length).alias("v")).first()["v"]


@pytest.mark.parametrize("dtype", [T.StringType(), T.IntegerType(), T.DoubleType(),
                                   T.DecimalType(18, 0), T.TimestampNTZType(), T.BooleanType()])
@pytest.mark.parametrize("value", [None, "", "   "])
def test_blank_is_null(spark, value, dtype):
    assert one(spark, value, dtype) is None


def test_text_is_cut_to_length(spark):
    assert one(spark, "abcdef", T.StringType(), 3) == "abc"
    df = spark.createDataFrame([("x" * 300,)], "c string")
    assert len(df.select(to_text("c")).first()[0]) == 255


def test_integer(spark):
    assert one(spark, "007", T.IntegerType()) == 7
    assert one(spark, " -12 ", T.IntegerType()) == -12


@pytest.mark.parametrize("bad", ["1.0", "1 234", "12a", "99999999999"])
def test_integer_rejects(spark, bad):
    with pytest.raises(Exception):
        one(spark, bad, T.IntegerType())


def test_decimal_comma(spark):
    assert one(spark, "1,5", T.DoubleType()) == 1.5
    assert one(spark, "0,00", T.DoubleType()) == 0.0
    assert one(spark, "0 ", T.DoubleType()) == 0.0


@pytest.mark.parametrize("bad", ["1 234,5", "NaN", "Infinity", "1d", "1e999"])
def test_float_rejects(spark, bad):
    with pytest.raises(Exception):
        one(spark, bad, T.DoubleType())


def test_decimal_rounds_half_away_from_zero(spark):
    assert one(spark, "12.5", T.DecimalType(18, 0)) == decimal.Decimal(13)
    assert one(spark, "-12.5", T.DecimalType(18, 0)) == decimal.Decimal(-13)


def test_day_first_timestamps(spark):
    assert one(spark, "15.05.2012 9:05", T.TimestampNTZType()) == dt.datetime(2012, 5, 15, 9, 5)
    assert one(spark, "02.06.2012", T.TimestampNTZType()) == dt.datetime(2012, 6, 2)
    assert one(spark, "1.2.2012 10:00:01", T.TimestampNTZType()) == dt.datetime(2012, 2, 1, 10, 0, 1)


@pytest.mark.parametrize("bad", ["31.02.2012", "2012-05-15", "15.05.12", "15.05.2012 25:00"])
def test_timestamp_rejects(spark, bad):
    with pytest.raises(Exception):
        one(spark, bad, T.TimestampNTZType())


def test_bits(spark):
    assert one(spark, "2", T.BooleanType()) is True
    assert one(spark, "0", T.BooleanType()) is False
    assert one(spark, "TRUE", T.BooleanType()) is True
    with pytest.raises(Exception):
        one(spark, "yes", T.BooleanType())


def test_convertible_matches_convert(spark):
    values = ["7", "1.0", "", None, "1,5", "abc", "15.05.2012", "31.02.2012"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = {r["c"]: r["ok"] for r in df.select(
        "c", convertible(F.col("c"), T.IntegerType()).alias("ok")).collect()}
    assert got["7"] and got[""] and got[None]
    assert not got["1.0"] and not got["abc"]
    ts = {r["c"]: r["ok"] for r in df.select(
        "c", convertible(F.col("c"), T.TimestampNTZType()).alias("ok")).collect()}
    assert ts["15.05.2012"] and not ts["31.02.2012"]


def test_text_key_ignores_trailing_spaces_and_case(spark):
    df = spark.createDataFrame([("Аб1 ",), (" аб1",), ("  ",)], "c string")
    keys = [r[0] for r in df.select(text_key("c")).collect()]
    assert keys == ["аб1", " аб1", None]
