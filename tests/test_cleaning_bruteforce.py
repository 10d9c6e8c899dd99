"""clean_calls against a plain-Python version of the same rules, row by row, on the
staged lines of sf0.01 and of the odd-rows tables (nulls, repeats, dirty values)."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from callsift.operators.cleaning import clean_calls
from callsift.profiles import LINE_CUT, STANDARD
from callsift.schema import INTEGER_COLUMNS

DATE_LAYOUTS = [
    (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "ymd"),
    (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})", "ymdt"),
    (r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", "ymd"),
    (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "mdy"),
]
TIME = re.compile(r"([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{1,9}))?)?")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def clean_text(v, tokens):
    if v is None or v in tokens:
        return None
    return v.strip() or None


def parse_date(v):
    if v is None:
        return None
    for pattern, kind in DATE_LAYOUTS:
        m = re.fullmatch(pattern, v)
        if not m:
            continue
        g = [int(x) for x in m.groups()]
        try:
            if kind == "mdy":
                return dt.date(g[2], g[0], g[1])
            if kind == "ymdt":
                if g[3] > 23 or g[4] > 59 or g[5] > 59:
                    continue
            return dt.date(g[0], g[1], g[2])
        except ValueError:
            continue
    return None


def timestamp(d, t):
    if d is None:
        return None
    if t is None:
        return dt.datetime(d.year, d.month, d.day)
    m = TIME.fullmatch(t)
    if not m:
        return None
    micro = int((m.group(4) or "")[:6].ljust(6, "0"))
    return dt.datetime(d.year, d.month, d.day, int(m.group(1)), int(m.group(2)), int(m.group(3) or 0), micro)


def to_int(v):
    if v is None or not NUMBER.fullmatch(v):
        return None
    x = decimal.Decimal(v)
    if x != x.to_integral_value() or not (-(2**63) <= x < 2**63):
        return None
    return int(x)


def digits(v):
    if v is None:
        return None
    return "".join(ch for ch in v if unicodedata.category(ch) == "Nd") or None


def clean_row(r, tokens):
    t = {c: clean_text(r[c], tokens) for c in ("date_appel", "heure_appel", "numero_telephone", "numero_court",
                                              "duree_appel", "duree_prise_en_charge", "duree_post_travail_agent",
                                              "indice", "raccrochage", "nom_agent", "type_appel")}
    d = parse_date(t["date_appel"])
    out = [r["line_id"], r["source_file"], r["line_no"], d, t["heure_appel"], t["numero_telephone"]]
    out += [to_int(t[c]) for c in ("numero_court", "duree_appel", "duree_prise_en_charge", "duree_post_travail_agent",
                                   "indice", "raccrochage")]
    out += [t["nom_agent"], t["type_appel"], d.isocalendar()[1] if d else None, timestamp(d, t["heure_appel"]),
            digits(t["numero_telephone"])]
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("profile", [STANDARD, LINE_CUT], ids=lambda p: p.name)
def test_clean_calls_matches_plain_python(spark, data_root, folder, profile):
    path = os.path.join(data_root, folder, "call_lines.parquet")
    lines = spark.read.parquet(path)
    got = {r[0]: tuple(r) for r in clean_calls(lines, profile).collect()}
    rows = pq.read_table(path).to_pylist()
    want = {r["line_id"]: clean_row(r, profile.null_tokens) for r in rows}
    assert len(got) == len(rows)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:3]]


def test_clean_calls_keeps_every_row_and_columns(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "call_lines.parquet"))
    out = clean_calls(lines)
    assert out.count() == lines.count()
    assert out.columns[:3] == ["line_id", "source_file", "line_no"]
    assert dict(out.dtypes)["datetime_appel"] == "timestamp_ntz"
    assert all(dict(out.dtypes)[c] == "bigint" for c in INTEGER_COLUMNS)
    assert out.where("(semaine IS NULL) <> (date_appel IS NULL)").count() == 0


def test_clean_calls_does_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "call_lines.parquet"))
    a = clean_calls(lines)
    b = clean_calls(lines.repartition(13, "indice"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
