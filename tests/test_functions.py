"""Golden values for the column expressions: tokens, trimming, dates, weeks, times,
integers, phones and header names. Phone numbers and names here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callsift.functions import text as tx
from callsift.functions import typing as ty


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_standard_null_tokens_are_exact_and_case_sensitive(spark):
    got = one_col(spark, ["", "NA", "NULL", " NA ", "na", "N/A", "null", None, "x"], lambda c: tx.null_tokens(c))
    assert got == [None, None, None, " NA ", "na", "N/A", "null", None, "x"]


def test_line_cut_null_tokens(spark):
    vals = list(tx.LINE_CUT_NULL_TOKENS) + [" NA ", "NONE", "n/a "]
    got = one_col(spark, vals, lambda c: tx.null_tokens(c, tx.LINE_CUT_NULL_TOKENS))
    assert got == [None] * 19 + [" NA ", "NONE", "n/a "]
    assert len(set(tx.LINE_CUT_NULL_TOKENS)) == 19


def test_trim_uses_python_whitespace(spark):
    ws = "".join(chr(c) for c in [9, 10, 11, 12, 13, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680, 0x2000,
                                  0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    vals = [ws + "a b" + ws, "x​", ws, "", None, "　agent a "]
    got = one_col(spark, vals, tx.trim_blank_to_null)
    assert got == ["a b", "x​", None, None, None, "agent a"]
    assert [v.strip() or None if v is not None else None for v in vals] == got


def test_clean_text_matches_tokens_before_trimming(spark):
    got = one_col(spark, [" NA ", "NA", "  ", "N/A"], tx.clean_text)
    assert got == ["NA", None, None, "N/A"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("Date Appel", "date_appel"),
        ("  DATE_APPEL ", "date_appel"),
        ("DUREE-APPEL", "duree_appel"),
        ("Durée appel", "dure_appel"),
        ("N° (court)", "n_court"),
        ("Nom Agent", "nom_agent"),
        ("﻿X", "x"),
        ("!!", ""),
    ],
)
def test_sanitize_name(spark, raw, expected):
    assert one_col(spark, [raw], tx.sanitize_name) == [expected]
    assert tx.sanitize_name_py(raw) == expected


def test_parse_call_date_layouts(spark):
    vals = ["2025-09-01", "2025-9-1", "2025-09-01 10:00:00", "2025/09/01", "01/09/2025", "13/09/2025",
            "2025", "2024-02-30", "2024-13-01", "2024-001-05", "2025-09-01T10:00:00", None, "1/2/2024"]
    got = one_col(spark, vals, ty.parse_call_date)
    d = dt.date
    assert got == [d(2025, 9, 1), d(2025, 9, 1), d(2025, 9, 1), d(2025, 9, 1), d(2025, 1, 9), None,
                   None, None, None, None, None, None, d(2024, 1, 2)]


def test_parse_call_date_dayfirst(spark):
    got = one_col(spark, ["01/09/2025", "13/09/2025", "2025-09-01", "09/13/2025"],
                  lambda c: ty.parse_call_date(c, dayfirst=True))
    assert got == [dt.date(2025, 9, 1), dt.date(2025, 9, 13), dt.date(2025, 9, 1), None]


def test_iso_week_and_year(spark):
    vals = [dt.date(2024, 12, 30), dt.date(2021, 1, 3), dt.date(2025, 9, 1), None]
    df = spark.createDataFrame([(v,) for v in vals], "d date")
    rows = df.select(ty.iso_week("d"), ty.iso_year("d")).collect()
    assert [tuple(r) for r in rows] == [(1, 2025), (53, 2020), (36, 2025), (None, None)]
    for v, r in zip(vals[:3], rows):
        assert (v.isocalendar()[1], v.isocalendar()[0]) == (r[0], r[1])


def test_call_timestamp(spark):
    rows = [
        (dt.date(2025, 9, 1), "8:05:03", dt.datetime(2025, 9, 1, 8, 5, 3)),
        (dt.date(2025, 9, 1), "08:05", dt.datetime(2025, 9, 1, 8, 5)),
        (dt.date(2025, 9, 1), None, dt.datetime(2025, 9, 1)),
        (dt.date(2025, 9, 1), "8", None),
        (dt.date(2025, 9, 1), "25:00:00", None),
        (dt.date(2025, 9, 1), "12h30", None),
        (dt.date(2025, 9, 1), "23:59:59.1234567", dt.datetime(2025, 9, 1, 23, 59, 59, 123456)),
        (None, "10:00:00", None),
    ]
    df = spark.createDataFrame([(d, t) for d, t, _ in rows], "d date, t string")
    got = [r[0] for r in df.select(ty.call_timestamp("d", "t")).collect()]
    assert got == [e for _, _, e in rows]
    assert dict(df.select(ty.call_timestamp("d", "t").alias("x")).dtypes)["x"] == "timestamp_ntz"


def test_to_int64(spark):
    vals = ["007", "12.0", "1e3", "-3", "9007199254740993", "12.5", "abc", "inf", "12d",
            "9223372036854775808", "9223372036854775807", "+5", "1e-30", None, "3000.0",
            "1.00000000000000000001e0", "1.50e1", "1.25e1", "1200e-2", "1210e-2", "0.0e-5", ".5e1", "1e-99999999999",
            "1000000000000000000001e-21"]
    got = one_col(spark, vals, ty.to_int64)
    assert got == [7, 12, 1000, -3, 9007199254740993, None, None, None, None,
                   None, 9223372036854775807, 5, None, None, 3000,
                   None, 15, None, 12, None, 0, 5, None,
                   None]


def test_phone_digits_keeps_unicode_digits(spark):
    vals = ["+33 (0)1 99", "01 99", "anonyme", None, "٠١٩٩", "０１ ９９", "(01) 99-00"]
    got = one_col(spark, vals, ty.phone_digits)
    assert got == ["330199", "0199", None, None, "٠١٩٩", "０１９９", "019900"]


def test_strict_integers_fail_on_fractions(spark):
    from pyspark.errors import PySparkException

    from callsift.operators.cleaning import clean_calls

    ok = spark.createDataFrame([("12.0",), ("NA",), ("7",)], "duree_appel string")
    assert [r.duree_appel for r in clean_calls(ok, strict=True).collect()] == [12, None, 7]
    bad = spark.createDataFrame([("12.5",)], "duree_appel string")
    with pytest.raises(PySparkException, match="duree_appel is not a whole 64-bit number: 12.5"):
        clean_calls(bad, strict=True).collect()
