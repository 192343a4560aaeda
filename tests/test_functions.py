"""Scalar conversions and checks on hand-made values, including odd ones."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import cleanse_words, is_date, is_numeric, mask_tail, to_money
from ledgerlake.plans.validation import email_domain_provider


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_is_date(spark):
    good = ["5/5/2003", " 12/30/2013 ", "2/29/2000", "20030505", "2003-05-05 10:11:12", "1/1/1753"]
    bad = ["2/29/1900", "30/12/2013", "5/5/03", "12/31/1752", "", None, "0005/05/2003", "2024-01-01 24:00:00"]
    rows = _one_col(spark, good + bad).select(is_date("v").alias("ok")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)


def test_is_numeric(spark):
    good = ["342", " -1.5 ", "$1,200.50", "1e3", ".5"]
    bad = ["XYZ", "NaN", "1d", "$", ".", "", None]
    rows = _one_col(spark, good + bad).select(is_numeric("v").alias("ok")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)


def test_to_money_rounds_half_away_from_zero(spark):
    rows = _one_col(spark, ["$1,200.50", "1.23455", "-0.00005", "", "abc", None]).select(
        to_money("v").alias("m")
    ).collect()
    assert [r.m for r in rows] == [Decimal("1200.5000"), Decimal("1.2346"), Decimal("-0.0001"), None, None, None]


def test_cleanse_keeps_inner_capitals(spark):
    rows = _one_col(spark, ["12,  second   Lane ,PO box", None]).select(cleanse_words("v").alias("c")).collect()
    assert rows[0].c == "12,Second Lane,PO Box"
    assert rows[1].c is None


def test_mask_tail(spark):
    rows = _one_col(spark, ["9100000000003496", "1234567", None]).select(mask_tail("v").alias("m")).collect()
    assert [r.m for r in rows] == ["************3496", "*******", None]


def test_email_provider_between_first_at_and_next_dot(spark):
    rows = _one_col(spark, ["k@x.y@gmail.example", "a@gmail.example", "gmail.example", "x@", None]).select(
        email_domain_provider(F.col("v")).alias("p")
    ).collect()
    assert [r.p for r in rows] == ["x", "gmail", "gmail", "", None]
