"""Staging parsers on hand-picked odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlens.functions.metrics import mean_half_up, ratio_half_up
from leadlens.functions.parse import (
    coerce_number,
    parse_date_prefix,
    parse_flag,
    parse_price,
    parse_wallclock_timestamp,
    utc_date,
)
from leadlens.functions.text import clean_enum, clean_text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("  L1  ", "L1"),
        (" L1　", "L1"),
        ("\tL1", "\tL1"),
        ("L 1", "L 1"),
        ("", ""),
        (None, None),
        ("  ", ""),
    ],
)
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


def test_clean_text_of_a_number(spark):
    assert one(spark, clean_text, 120, "v long") == "120"


def test_clean_enum_lowercases_after_trim(spark):
    assert one(spark, clean_enum, " APARTMENT ") == "apartment"


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("100", 100),
        (" 100 ", 100),
        ("12.5", 13),
        ("12.4999999999999999999", 12),
        ("-12.5", -13),
        ("-0.4", 0),
        ("007", 7),
        ("n/a", None),
        ("", None),
        ("1e3", None),
        ("12.", None),
        (".5", None),
        ("1,000", None),
        ("99999999999999999999999", None),
        (None, None),
    ],
)
def test_parse_price(spark, raw, expected):
    assert one(spark, parse_price, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-03-05", dt.date(2024, 3, 5)),
        (" 2024-03-05 ", dt.date(2024, 3, 5)),
        ("2024-03-05 10:11:12", dt.date(2024, 3, 5)),
        ("2024-03-05T10:11", dt.date(2024, 3, 5)),
        ("2024/03/05", None),
        ("2024.03.05", None),
        ("2023-02-29", None),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2024-03-05x", None),
        ("2024-03-05\n", None),
        (None, None),
    ],
)
def test_parse_date_prefix(spark, raw, expected):
    assert one(spark, parse_date_prefix, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-03-05 10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("2024-03-05T10:11:12Z", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("2024-03-05 10:11:12+01:00", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("2024-03-05 10:11", dt.datetime(2024, 3, 5, 10, 11, 0)),
        ("2024-03-05T10:11-02:00", dt.datetime(2024, 3, 5, 10, 11, 0)),
        ("05/03/2024 10:11", None),
        ("not available", None),
        ("2024-03-05 24:00:00", None),
        ("2024-03-05 10:60:00", None),
        ("2024-03-05 10:11:60", None),
        ("2023-02-29 10:00:00", None),
        ("2024-03-05", None),
        (None, None),
    ],
)
def test_parse_wallclock_timestamp(spark, raw, expected):
    assert one(spark, parse_wallclock_timestamp, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("yes", True), (" Y ", True), ("1", True), ("TRUE", True), ("no", False), ("n", False), ("0", False),
     ("unknown", None), (None, None)],
)
def test_parse_flag(spark, raw, expected):
    assert one(spark, parse_flag, raw) == expected


@pytest.mark.parametrize("raw, expected", [("3", 3.0), ("0.25", 0.25), ("n/a", None), ("NaN", None), ("", None), ("3d", None), ("4F", None), ("0x1p3", None), ("-1e3", -1000.0), ("1e999", None)])
def test_coerce_number(spark, raw, expected):
    assert one(spark, coerce_number, raw) == expected


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date("t").alias("d")).first()["d"] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "num, den, expected",
    [(57, 800, 0.0713), (1, 3, 0.3333), (2, 3, 0.6667), (1, 8, 0.125), (0, 5, 0.0), (5, 0, None), (3, 7, 0.4286)],
)
def test_ratio_half_up(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(ratio_half_up("n", "d").alias("r")).first()["r"] == expected


def test_mean_half_up_is_exact_on_ties(spark):
    # 0.0001 and 0.0002 average to the tie 0.00015, which rounds up; a float mean lands below it.
    df = spark.createDataFrame([(0.0001,), (0.0002,), (None,)], "r double")
    assert df.agg(mean_half_up("r").alias("m")).first()["m"] == 0.0002
