"""Column functions on small hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billwise.functions.amounts import parse_amount
from billwise.functions.dates import parse_mixed_date
from billwise.functions.text import WHITESPACE, clean_text, trim_text
from billwise.functions.values import (
    clean_name,
    discount_rate,
    is_valid_name,
    recode,
    shipment_value,
    status_value,
)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


DATES = [
    ("2019-04-07", dt.date(2019, 4, 7)),
    ("2019-4-7", dt.date(2019, 4, 7)),
    (" 2019-04-07\t", dt.date(2019, 4, 7)),
    ("04/07/2019", dt.date(2019, 4, 7)),
    ("03/04/2021", dt.date(2021, 3, 4)),
    ("04-03-2021", dt.date(2021, 3, 4)),
    ("2019/04/07", dt.date(2019, 4, 7)),
    ("2019/04/07 13:05:22", dt.date(2019, 4, 7)),
    ("07-Apr-2019", dt.date(2019, 4, 7)),
    ("07-apr-19", dt.date(2019, 4, 7)),
    ("Apr 07, 2019", dt.date(2019, 4, 7)),
    ("APR 7, 2019", dt.date(2019, 4, 7)),
    ("03/04/70", dt.date(1970, 3, 4)),
    ("04/07/69", dt.date(1969, 4, 7)),
    ("04/07/68", dt.date(2068, 4, 7)),
    ("2021-03-04T23:30:00-05:00", dt.date(2021, 3, 5)),
    ("2021-03-04T01:30:00+05:00", dt.date(2021, 3, 3)),
    ("2021-03-04T23:30:00Z", dt.date(2021, 3, 4)),
    ("2021-03-04 23:30", dt.date(2021, 3, 4)),
    ("2021-03-04T23:30:00.123456", dt.date(2021, 3, 4)),
    ("02/30/2021", None),
    ("13/01/2020", None),
    ("2021-02-29", None),
    ("2020-02-29", dt.date(2020, 2, 29)),
    ("2021-03-04T25:00:00", None),
    ("1234", None),
    ("TBD", None),
    ("", None),
    ("NA", None),
    (None, None),
    ("0000-01-01", None),
    ("March 4, 2021", None),
]


def test_parse_mixed_date(spark):
    values = [v for v, _ in DATES]
    assert _apply(spark, values, parse_mixed_date) == [d for _, d in DATES]


def test_parse_mixed_date_with_further_patterns(spark):
    patterns = ["MMMM d, yyyy", "d.M.yyyy", "d.M.yy", "d/M/yyyy", "yyyyMMdd HH:mm"]
    expected = [
        ("March 4, 2021", dt.date(2021, 3, 4)),
        (" 4.3.2021 ", dt.date(2021, 3, 4)),
        ("4.3.70", dt.date(1970, 3, 4)),
        ("20210304 13:05", dt.date(2021, 3, 4)),
        ("03/04/2021", dt.date(2021, 3, 4)),
        ("25/12/2021", dt.date(2021, 12, 25)),
        ("31.2.2021", None),
        ("March 2021", None),
        ("", None),
        (None, None),
    ]
    values = [v for v, _ in expected]
    assert _apply(spark, values, lambda c: parse_mixed_date(c, patterns)) == [
        d for _, d in expected]
    assert _apply(spark, values[:4], parse_mixed_date) == [None] * 4


AMOUNTS = [
    ("12", Decimal("12.00")),
    ("12.345", Decimal("12.35")),
    ("-12.345", Decimal("-12.35")),
    ("12.3449", Decimal("12.34")),
    (" 7.005 ", Decimal("7.01")),
    ("+3.5", Decimal("3.50")),
    ("-0.004", Decimal("0.00")),
    ("1,234.50", None),
    ("$ 12.00", None),
    ("-", None),
    ("12.", None),
    (".5", None),
    ("N/A", None),
    ("null", None),
    ("12345678901234567.00", None),
    ("1234567890123456.99", Decimal("1234567890123456.99")),
    (None, None),
]


def test_parse_amount(spark):
    assert _apply(spark, [v for v, _ in AMOUNTS], parse_amount) == [a for _, a in AMOUNTS]


NAMES = [
    ("o'neil smith-jones", True, "ONeil SmithJones"),
    ("ACME LLC", True, "Acme Llc"),
    ("  acme llc\t", True, "Acme Llc"),
    ("Mc'Quill Fex", True, "McQuill Fex"),
    ("Ça-Vent Pux", False, None),
    ("Grand Kell-Marsh Labs", False, None),
    ("acme  llc", False, None),
    ("Acme, Llc", False, None),
    ("Solo", False, None),
    ("", False, None),
    (None, False, None),
]


def test_names(spark):
    values = [v for v, _, _ in NAMES]
    assert _apply(spark, values, is_valid_name) == [ok for _, ok, _ in NAMES]
    assert _apply(spark, values, clean_name) == [c for _, _, c in NAMES]


def test_status_values(spark):
    values = ["Active ", "y", "N", "INACTIVE", "pending", "NA", "", None]
    expected = ["ACTIVE", "ACTIVE", "INACTIVE", "INACTIVE", None, None, None, None]
    assert _apply(spark, values, status_value) == expected


def test_shipment_values(spark):
    values = [" GROUND ", "ground", "COURIER", "2DAY", "EXPRESS", None]
    assert _apply(spark, values, shipment_value) == ["GROUND", None, None, "2DAY", "EXPRESS", None]


def test_trim_unicode_spaces(spark):
    values = [" A00001 ", "\tx ", "NaN", " None "]
    assert _apply(spark, values, clean_text) == ["A00001", "x", None, None]


@pytest.mark.parametrize("kind,rate", [("GROUND", "0.80"), ("FREIGHT", "0.70"), ("2DAY", "0.50"),
                                       ("EXPRESS", "1.00"), ("COURIER", "1.00"), (None, "1.00")])
def test_discount_rate(spark, kind, rate):
    assert _apply(spark, [kind], discount_rate) == [Decimal(rate)]


def test_recode(spark):
    assert _apply(spark, ["EXPRESS", "GROUND", None], recode) == ["GROUND", "GROUND", None]


def test_trimming_removes_every_whitespace_character_at_either_end(spark):
    texts = ["", "a", "Ø", "a b", "\x7f", "\x01a", "aØ"]
    texts += [t for w in WHITESPACE for t in (w, f"{w}a", f"a{w}", f"{w}é {w}b{w}{w}", f"a{w}b")]
    assert _apply(spark, texts, trim_text) == [t.strip(WHITESPACE) for t in texts]
