"""Boundary cases of the scalar functions, tiers and encodings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.scalars import (
    calendar_features,
    email_from_name,
    parse_day_first_strict,
    purchase_timestamp,
    region_of_state,
    to_number,
)


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,expected", [("abc", None), ("1,5", None), ("NaN", None), ("2.0", 2.0), (" 1e3 ", 1000.0), ("R$ 120,00", None), ("-", None)])
def test_to_number(spark, text, expected):
    assert one(spark, to_number, text) == expected


def test_day_first_dates(spark):
    assert one(spark, parse_day_first_strict, "5/3/2025") == dt.date(2025, 3, 5)
    assert one(spark, parse_day_first_strict, "05/03/2025") == dt.date(2025, 3, 5)
    with pytest.raises(Exception, match="31/02/2025"):
        one(spark, parse_day_first_strict, "31/02/2025")


def test_purchase_timestamp_missing_time(spark):
    df = spark.createDataFrame([("2024-03-05", None), (None, "10:00:00"), ("2024-03-05", " 10:05 "), ("2024-02-30", "10:00:00")], "d string, t string")
    rows = df.select(
        purchase_timestamp("d", "t", "null").alias("a"), purchase_timestamp("d", "t", "midnight").alias("b")
    ).collect()
    assert rows[0]["a"] is None and rows[0]["b"] == dt.datetime(2024, 3, 5)
    assert rows[1]["a"] is None and rows[1]["b"] is None
    assert rows[2]["a"] == dt.datetime(2024, 3, 5, 10, 5)
    assert rows[3]["a"] is None and rows[3]["b"] is None


def test_calendar_of_new_year_2021(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 12),)], "ts timestamp_ntz").select(
        *[c.alias(n) for n, c in calendar_features("ts").items()]
    )
    r = df.first()
    assert (r["year"], r["weekday"], r["weekend"], r["iso_week"]) == (2021, 4, 0, 53)


def test_email_from_name(spark):
    df = spark.createDataFrame([("Dr. João da Conceição",)], "name string")
    assert df.select(email_from_name("name", F.lit(7), F.lit("example.com")).alias("e")).first()["e"] == "drjoodaconceio7@example.com"


@pytest.mark.parametrize("code,region", [("SP", "Sudeste"), ("DF", "Centro-Oeste"), ("XX", "Desconhecida"), (None, "Desconhecida")])
def test_region_of_state(spark, code, region):
    assert one(spark, region_of_state, code) == region
