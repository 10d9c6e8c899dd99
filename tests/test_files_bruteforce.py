"""File-level jobs against plain Python over the same landed files (sf0.01 and odd)."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from callsift.functions.text import sanitize_name_py
from callsift.plans import landing, loading
from callsift.profiles import LINE_CUT, STANDARD
from callsift.schema import FACT_COLUMNS, RAW_CALL_COLUMNS

from test_cleaning_bruteforce import clean_row
from test_parsing_bruteforce import decode, encoding_of, fit, line_cut_records, standard_records

FOLDERS = ["sf0.01", "odd"]


def landed(data_dir, name="drop_files"):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def table_rows(data_dir, name):
    return [tuple(r.values()) for r in landed(data_dir, name)]


def csv_files(data_dir):
    return [f for f in landed(data_dir) if f["length"] > 0 and f["file_name"].lower().endswith(".csv")]


def header_of(text: str):
    return next(csv.reader(io.StringIO(text, newline=""), doublequote=True), [""])


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoding_and_decoding(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    enc = {r.file_id: r.encoding for r in landing.encoding_profile(spark, d).collect()}
    assert enc == {f["file_id"]: encoding_of(f["content"]) for f in landed(d)}
    text = {r.file_id: r.text for r in landing.decode_fallback(spark, d).collect()}
    assert text == {f["file_id"]: decode(f["content"], False) for f in landed(d) if f["length"] > 0}
    lossy = {r.file_id: (r.text_dropped, r.text_replaced) for r in landing.decode_lossy(spark, d).collect()}
    want = {}
    for f in landed(d):
        c = f["content"]
        if f["length"] == 0 or c[:2] in (b"\xff\xfe", b"\xfe\xff"):
            continue
        body = c[3:] if c.startswith(b"\xef\xbb\xbf") else c
        want[f["file_id"]] = (body.decode("utf-8", "ignore"), body.decode("utf-8", "replace"))
    assert lossy == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_headers_and_names(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    heads = {f["file_id"]: header_of(decode(f["content"], False)) for f in csv_files(d)}
    assert {r.file_id: list(r.columns) for r in landing.csv_header_probe(spark, d).collect()} == heads
    got = {(r.file_id, r.position): (r.raw_name, r.column_name, r.problem)
           for r in landing.sanitize_columns(spark, d).collect()}
    want = {}
    for fid, h in heads.items():
        names = [sanitize_name_py(x) for x in h]
        for i, (raw, name) in enumerate(zip(h, names), start=1):
            problem = "empty" if name == "" else "collision" if names.count(name) > 1 else None
            want[(fid, i)] = (raw, name, problem)
    assert got == want
    kept = {r.file_id: (list(r.kept_columns), r.dropped) for r in landing.drop_comment_column(spark, d).collect()}
    assert kept == {fid: ([x for x in h if x.strip().upper() != "COMMENTAIRE"],
                          sum(x.strip().upper() == "COMMENTAIRE" for x in h)) for fid, h in heads.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_truncate_at_comment(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {(r.file_id, r.line_no): r.text for r in landing.truncate_at_comment(spark, d).collect()}
    want = {}
    for f in csv_files(d):
        text = decode(f["content"], True)
        lines = re.split(r"\r\n|\r|\n", text)
        if re.search(r"[\r\n]$", text):
            lines = lines[:-1]
        first = lines[0].split(",")
        if "COMMENTAIRE" in first:
            k = first.index("COMMENTAIRE")
            lines = [",".join(x.split(",")[:k]) if len(x.split(",")) > k else x for x in lines]
        for i, x in enumerate(lines, start=1):
            want[(f["file_id"], i)] = x
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_by_name_and_quarantine(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {(r.file_id, r.record_no): tuple(r)[2:] for r in landing.union_files_by_name(spark, d).collect()}
    longs = {(r.file_id, r.record_no): (r.fields, r.reason) for r in landing.bad_line_quarantine(spark, d).collect()}
    want, want_long = {}, {}
    for f in csv_files(d):
        header, data = standard_records(decode(f["content"], False))
        names = [sanitize_name_py(x) for x in header]
        for i, r in enumerate(data, start=1):
            vals = fit(r, len(header))
            want[(f["file_id"], i)] = (f["file_name"], *[vals[names.index(c)] if c in names else None
                                                          for c in RAW_CALL_COLUMNS])
            if len(r) > len(header):
                want_long[(f["file_id"], i)] = (len(r), "too_many_fields")
    assert got.keys() == want.keys()
    assert all([x.replace("\r\n", "\n") if x else x for x in got[k]] ==
               [x.replace("\r\n", "\n") if x else x for x in want[k]] for k in want)
    assert longs == want_long


def python_load(f, line_cut=False):
    """One file's fact rows in plain Python, or None if it cannot load: decode, parse,
    check the header, bind by name and clean."""
    if f["length"] == 0:
        return None
    tokens = (LINE_CUT if line_cut else STANDARD).null_tokens
    header, data = (line_cut_records if line_cut else standard_records)(decode(f["content"], line_cut))
    names = [sanitize_name_py(h) for h in header if h.strip().upper() != "COMMENTAIRE"]
    if "" in names or len(set(names)) < len(names) or set(names) - set(FACT_COLUMNS):
        return None
    all_names = [sanitize_name_py(h) for h in header]
    rows = []
    for r in data:
        vals = fit(r, len(header))
        raw = {c: (vals[all_names.index(c)] if c in all_names else None) for c in RAW_CALL_COLUMNS}
        cleaned = clean_row({"line_id": None, "source_file": f["file_name"], "line_no": None, **raw}, tokens)
        rows.append(tuple(cleaned[3:]) + (f["file_name"],))
    return rows


def ledger_names(data_dir):
    return {r["file_name"] for r in pq.read_table(os.path.join(data_dir, "import_ledger.parquet")).to_pylist()}


def by_landing(files):
    return sorted(files, key=lambda f: (f["landed_at"], f["file_id"]))


def python_ingest(data_dir, line_cut=False):
    """The load rules in plain Python: skip by ledger and first-landed copy, then load."""
    seen, rows = ledger_names(data_dir), []
    for f in by_landing(f for f in landed(data_dir) if f["file_name"].lower().endswith(".csv")):
        if f["file_name"] not in seen:
            seen.add(f["file_name"])
            rows += python_load(f, line_cut) or []
    return rows


def norm(rows):
    return sorted((tuple((x.replace("\r\n", "\n") if isinstance(x, str) else x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("line_cut", [False, True], ids=["standard", "line_cut"])
def test_ingest_matches_plain_python(spark, data_root, folder, line_cut):
    d = os.path.join(data_root, folder)
    job = loading.ingest_raw_drop if line_cut else loading.ingest_files
    got = [tuple(r) for r in job(spark, d).collect()]
    assert norm(got) == norm(python_ingest(d, line_cut))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_statistical_guess_agrees_with_byte_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rule = {r.file_id: r.encoding for r in landing.encoding_profile(spark, d).collect()}
    for r in landing.encoding_guess_statistical(spark, d).collect():
        assert r.encoding == rule[r.file_id].replace("utf-8-sig", "utf-8")
        assert 0.0 <= r.confidence <= 1.0


def test_statistical_guess_on_made_up_bytes(spark):
    from callsift.functions.encoding import guess_encoding

    text = "Réclamation facture, rappel demandé — client absent. " * 20
    samples = [text.encode("utf-8"), text.encode("cp1252"), text.encode("utf-16"), text.encode("utf-8-sig")]
    df = spark.createDataFrame([(bytearray(b),) for b in samples], "c binary")
    got = [(r.g.encoding, r.g.confidence) for r in df.select(guess_encoding("c").alias("g")).collect()]
    assert [g[0] for g in got] == ["utf-8", "cp1252", "utf-16", "utf-8"]
    assert all(g[1] > 0.99 for g in got)
    mojibake = spark.createDataFrame([(bytearray(text.encode("utf-8").decode("cp1252").encode("utf-8")),)], "c binary")
    assert mojibake.select(guess_encoding("c")["confidence"]).first()[0] < 0.99
