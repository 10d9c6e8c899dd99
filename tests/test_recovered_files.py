"""Loads with comments, and files recovered from their headers, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata

import pytest

from callsift.functions.text import sanitize_name_py
from callsift.plans import loading
from callsift.plans.ingest import load_files
from callsift.plans.recovery import recover_files
from callsift.profiles import STANDARD
from callsift.schema import RAW_CALL_COLUMNS
from callsift.sinks import facts as fs
from test_cleaning_bruteforce import clean_row
from test_files_bruteforce import by_landing, ledger_names, python_load
from test_files_bruteforce import landed as landed_rows
from test_loads import empty_ledger, landed, targets
from test_parsing_bruteforce import decode, fit, standard_records

FOLDERS = ["sf0.01", "odd"]
IGNORED = {"", "commentaire", "semaine", "datetime_appel", "numero_telephone_clean", "source_file"}


def text(value):
    return None if value in (None, "", "NA", "NULL") else value.strip() or None


def tried(data_dir):
    seen = ledger_names(data_dir)
    for f in by_landing(f for f in landed_rows(data_dir) if f["file_name"].lower().endswith(".csv")):
        if f["file_name"] not in seen:
            seen.add(f["file_name"])
            yield f


def cleaned(f, names, fields):
    raw = {c: fields[names.index(c)] if c in names else None for c in RAW_CALL_COLUMNS}
    return tuple(clean_row({"line_id": None, "source_file": None, "line_no": None, **raw}, STANDARD.null_tokens)[3:])


def recovered(f):
    if not f["length"]:
        return []
    header, data = standard_records(decode(f["content"], False))
    plain = lambda h: "".join(c for c in unicodedata.normalize("NFD", h) if unicodedata.category(c)[0] != "M")
    names = ["" if h.strip().upper() == "COMMENTAIRE" else sanitize_name_py(plain(h)) for h in header]
    known = [n for n in names if n in RAW_CALL_COLUMNS]
    if not known or len(set(known)) < len(known):
        return []
    rows = []
    for record in data:
        fields = fit(record, len(header))
        extra = [(n, text(v)) for n, v in zip(names, fields) if n not in IGNORED and n not in known]
        rows.append((*cleaned(f, names, fields), f["file_name"], extra))
    return rows


def same(rows):
    return sorted(repr(r).replace("\\r\\n", "\\n") for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refused_files_are_recovered(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = [(*r[:-1], [tuple(e) for e in r.extra]) for r in loading.recover_rejected_files(spark, d).collect()]
    assert same(got) == same(row for f in tried(d) if python_load(f) is None for row in recovered(f))


@pytest.mark.parametrize("folder", FOLDERS)
def test_comments_are_loaded(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    undated = lambda r: (*r[1:11], *r[13:])  # dates are read day first here
    want = []
    for f in tried(d):
        header, data = standard_records(decode(f["content"], False)) if f["length"] else ([], [])
        names = [sanitize_name_py(h) for h in header]
        if python_load(f) is not None and names.count("commentaire") < 2:
            for fields in (fit(r, len(header)) for r in data if len(r) <= len(header)):
                comment = text(fields[names.index("commentaire")]) if "commentaire" in names else None
                want.append(undated((*cleaned(f, names, fields), comment, f["file_name"])))
    assert same(undated(tuple(r)) for r in loading.ingest_with_comments(spark, d).collect()) == same(want)


def test_recovery_goes_on_with_the_table(spark):
    """File contents are made up for the test."""
    t = targets(spark)
    files = landed(spark, [
        ("landing/cc001", "plain.csv", b"INDICE\n1\n"),
        ("landing/cc001", "accent.csv", "Durée appel,Canal,canal,,INDICE\n12,NA,tel,x,2\n5\n".encode()),
        ("landing/cc001", "twice.csv", "INDICE,Indicé\n1,2\n".encode()),
        ("landing/cc001", "none.csv", b"CANAL\ntel\n"),
        ("landing/cc001", "empty.csv", b""),
    ])
    load_files(spark, files, t, initial_ledger=empty_ledger(spark))
    report = {r.file: (r.status, r.rows) for r in recover_files(spark, files, t).collect()}
    assert report == {"accent.csv": ("success", 2), "twice.csv": ("error", None), "none.csv": ("error", None), "empty.csv": ("error", None)}
    want = {(1, None, None), (2, 12, (("canal", None), ("canal", "tel"))), (None, 5, (("canal", None), ("canal", None)))}
    rows = lambda: [(r.indice, r.duree_appel, r.extra and tuple(map(tuple, r.extra))) for r in fs.read_fact_table(spark, t.table).collect()]
    assert set(rows()) == want and len(rows()) == 3
    assert "accent.csv" not in {r.file for r in recover_files(spark, files, t).collect()}
    assert len(rows()) == 3


def test_a_declared_encoding_replaces_detection(spark):
    t = targets(spark)
    files = landed(spark, [("landing/cc001", "x.csv", "DATE_APPEL,Nom Agent\n03/04/2025,é\n".encode())])
    report = load_files(spark, files, t, initial_ledger=empty_ledger(spark), encoding="latin-1", dayfirst=True).first()
    row = fs.read_fact_table(spark, t.table).first()
    assert (report.encoding, row.nom_agent, row.date_appel) == ("iso8859-1", "Ã©", dt.date(2025, 4, 3))
    with pytest.raises(ValueError):
        load_files(spark, files, targets(spark), initial_ledger=empty_ledger(spark), encoding="shift_jis")
