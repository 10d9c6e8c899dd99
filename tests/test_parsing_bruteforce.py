"""CSV parsing of landed files against Python's csv module.

Whole files of sf0.01 and the odd-rows tables are decoded and parsed in plain Python
and compared record by record with csv_scan (standard dialect) and payload_csv_scan
(line_cut dialect); random texts from hypothesis exercise quotes, escapes and breaks.
"""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsift.functions import csvtext as ct
from callsift.plans import landing


def encoding_of(c: bytes):
    if not c:
        return None
    if c.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig"
    if c[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16"
    try:
        c.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError:
        return "cp1252"


def decode(c: bytes, lossy: bool) -> str:
    enc = encoding_of(c)
    if enc == "cp1252":
        if lossy:
            return c.decode("cp1252", errors="ignore")
        return "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in c)
    if enc == "utf-16":
        return c.decode("utf-16", errors="ignore" if lossy else "strict")
    return c.decode(enc, errors="ignore" if lossy else "replace")


def fit(row, width):
    return (row + [None] * width)[:width]


def standard_records(text: str):
    rows = list(csv.reader(io.StringIO(text, newline=""), escapechar="\\", doublequote=True))
    header, data = rows[0], [r for r in rows[1:] if r]
    return header, data


def line_cut_records(text: str):
    lines = re.split(r"\r\n|\r|\n", text)
    if re.search(r"[\r\n]$", text):
        lines = lines[:-1]
    first = lines[0].split(",")
    if "COMMENTAIRE" in first:
        k = first.index("COMMENTAIRE")
        lines = [",".join(ln.split(",")[:k]) if len(ln.split(",")) > k else ln for ln in lines]
    rows = list(csv.reader(io.StringIO("\n".join(lines), newline=""), doublequote=True))
    header = rows[0]
    data = [r for r in rows[1:] if r and len(r) <= len(header)]
    return header, data


def expected(data_dir: str, parse, lossy: bool):
    out = {}
    for f in pq.read_table(os.path.join(data_dir, "drop_files.parquet")).to_pylist():
        if f["length"] == 0 or not f["file_name"].lower().endswith(".csv"):
            continue
        header, data = parse(decode(f["content"], lossy))
        for i, r in enumerate(data, start=1):
            out[(f["file_id"], i)] = fit(r, len(header))
    return out


def normalise_breaks(v):
    return [x.replace("\r\n", "\n") if x is not None else None for x in v]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_scan_matches_python_csv(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {(r.file_id, r.record_no): list(r.fields) for r in landing.csv_scan(spark, d).collect()}
    want = expected(d, standard_records, lossy=False)
    assert got.keys() == want.keys()
    bad = [k for k in want if normalise_breaks(got[k]) != normalise_breaks(want[k])]
    assert not bad, [(got[k], want[k]) for k in bad[:2]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_csv_scan_matches_python_csv(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {(r.file_id, r.record_no): list(r.fields) for r in landing.payload_csv_scan(spark, d).collect()}
    want = expected(d, line_cut_records, lossy=True)
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_ragged_rows_counts_short_and_long(spark, sf001):
    rows = {r.file_id: r for r in landing.ragged_rows(spark, sf001).collect()}
    for f in pq.read_table(os.path.join(sf001, "drop_files.parquet")).to_pylist():
        if f["length"] == 0 or not f["file_name"].lower().endswith(".csv"):
            continue
        header, data = standard_records(decode(f["content"], False))
        r = rows[f["file_id"]]
        assert (r.records, r.short_rows, r.long_rows) == (
            len(data), sum(len(x) < len(header) for x in data), sum(len(x) > len(header) for x in data))


# Made-up CSV text for the property test: a small alphabet rich in separators.
cells = st.text(alphabet=st.sampled_from(list('ab ,"\\\n\ré')), max_size=8)


def quote(cell: str) -> str:
    return '"' + cell.replace("\\", "\\\\").replace('"', '""') + '"'


rows_st = st.lists(st.lists(cells, min_size=1, max_size=4), min_size=1, max_size=5)


def parse_all(spark, texts, escape):
    """Records and their fields for many texts in one Spark job."""
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = F.transform(F.filter(ct.records("t", escape), lambda r: r != ""), lambda r: ct.fields(r, escape))
    return [[list(f) for f in row.p] for row in df.select(parsed.alias("p")).collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows_st, min_size=1, max_size=20))
def test_quoted_records_round_trip(spark, tables):
    texts = ["\n".join(",".join(quote(c) for c in r) for r in rows) + "\n" for rows in tables]
    assert parse_all(spark, texts, True) == tables


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab,"\n\r')), max_size=30), min_size=1, max_size=20))
def test_any_line_cut_text_matches_python_csv(spark, texts):
    want = [[r for r in csv.reader(io.StringIO(t, newline=""), doublequote=True) if r] for t in texts]
    assert parse_all(spark, texts, False) == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab,"\\\n')), max_size=30), min_size=1, max_size=20))
def test_any_standard_text_matches_python_csv(spark, texts):
    # Python's reader turns a backslash ending the whole input into a line break; a
    # backslash always has a following character in real files, so skip that case.
    texts = [t for t in texts if not t.endswith("\\")] or ["a"]
    want = [[r for r in csv.reader(io.StringIO(t, newline=""), escapechar="\\", doublequote=True) if r]
            for t in texts]
    assert parse_all(spark, texts, True) == want
