"""Loads of small landed files built here: golden rows, failures, re-runs and resume.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from callsift.plans.ingest import LoadTargets, load_files
from callsift.schema import LANDED_FILE_SCHEMA, LEDGER_SCHEMA
from callsift.session import work_root
from callsift.sinks import facts as fs

GOLDEN = (
    "DATE_APPEL,HEURE_APPEL,NUMERO_TELEPHONE,NUMERO_COURT,DUREE_APPEL,DUREE_PRISE_EN_CHARGE,"
    "DUREE_POST_TRAVAIL_AGENT,INDICE,RACCROCHAGE,Nom Agent,COMMENTAIRE\n"
    "2025-09-01,08:05:03,+33 1 99 00 00 01,0800,125,7,30,1001,1, agent a ,ok\n"
    '2025-09-01,23:59:59,anonyme,3000,12.0,NA,NULL,1002,0,agent b,"rappel, demain"\n'
    '2024-12-30,00:00:00,(01) 99-00-00-03,,abc,0,5,1003,1,N/A,"ligne 1\nligne 2"\n'
    "2025-02-30,10:00:00,,3000,-3,1e3,,1004,0, NA ,\n"
    '2021-01-03,25:00:00,0199000005,3000,60,2,3,1005,1,   ,"il a dit ""non"""\n'
)

T0 = dt.datetime(2025, 9, 2, 7, 0, 0)


def landed(spark, files):
    rows = [
        (i, folder, name, T0 + dt.timedelta(minutes=i), len(data), bytearray(data))
        for i, (folder, name, data) in enumerate(files, start=1)
    ]
    return spark.createDataFrame(rows, LANDED_FILE_SCHEMA)


def targets(spark):
    return LoadTargets.under(f"{work_root(spark)}/test-loads-{uuid.uuid4().hex[:8]}")


def empty_ledger(spark):
    return spark.createDataFrame([], LEDGER_SCHEMA)


def by_indice(df):
    return {r.indice: r for r in df.collect()}


def test_golden_file_standard(spark):
    t = targets(spark)
    files = landed(spark, [("landing/cc001", "2025-09-01_cc001_appels_entrants.csv", GOLDEN.encode())])
    report = load_files(spark, files, t, initial_ledger=empty_ledger(spark)).collect()
    assert [(r.status, r.rows, r.encoding) for r in report] == [("success", 5, "utf-8")]
    rows = by_indice(fs.read_fact_table(spark, t.table))
    assert set(rows) == {1001, 1002, 1003, 1004, 1005}
    r = rows[1001]
    assert (r.date_appel, r.semaine, r.datetime_appel, r.numero_telephone_clean, r.numero_court, r.nom_agent) == (
        dt.date(2025, 9, 1), 36, dt.datetime(2025, 9, 1, 8, 5, 3), "33199000001", 800, "agent a")
    r = rows[1002]
    assert (r.duree_appel, r.duree_prise_en_charge, r.numero_telephone_clean) == (12, None, None)
    r = rows[1003]
    assert (r.semaine, r.numero_court, r.duree_appel, r.nom_agent) == (1, None, None, "N/A")
    r = rows[1004]
    assert (r.date_appel, r.semaine, r.duree_appel, r.duree_prise_en_charge, r.nom_agent) == (None, None, -3, 1000, "NA")
    r = rows[1005]
    assert (r.semaine, r.datetime_appel, r.nom_agent) == (53, None, None)
    assert all(r.source_file == "2025-09-01_cc001_appels_entrants.csv" for r in rows.values())


def test_golden_file_line_cut(spark):
    t = targets(spark)
    files = landed(spark, [("landing/cc001", "2025-09-01_cc001_appels_entrants.csv", GOLDEN.encode())])
    report = load_files(spark, files, t, profile="line_cut", initial_ledger=empty_ledger(spark)).collect()
    assert [(r.status, r.rows) for r in report] == [("success", 6)]
    rows = fs.read_fact_table(spark, t.table).collect()
    assert len(rows) == 6
    junk = [r for r in rows if r.indice is None]
    assert len(junk) == 1 and junk[0].date_appel is None
    assert {r.indice: r.nom_agent for r in rows if r.indice}[1003] is None


def test_rerun_loads_nothing_twice_and_failures_do_not_block(spark):
    t = targets(spark)
    files = landed(spark, [
        ("landing/cc001", "a.csv", GOLDEN.encode()),
        ("landing/cc001", "empty.csv", b""),
        ("landing/cc001", "header_only.csv", b"DATE_APPEL,INDICE\n"),
        ("landing/cc001", "canal.csv", b"DATE_APPEL,CANAL\n2025-01-01,tel\n"),
        ("landing/cc002", "a.csv", b"DATE_APPEL,INDICE\n2025-01-01,1\n"),
        ("landing/cc002", "notes.txt", b"hello"),
    ])
    first = {(r.file, r.file_id): (r.status, r.rows) for r in load_files(
        spark, files, t, initial_ledger=empty_ledger(spark)).collect()}
    assert first == {
        ("a.csv", 1): ("success", 5),
        ("empty.csv", 2): ("error", None),
        ("header_only.csv", 3): ("success", 0),
        ("canal.csv", 4): ("error", None),
        ("a.csv", 5): ("skipped", None),
    }
    ledger = {r.file_name for r in fs.read_ledger(spark, t.ledger).collect()}
    assert ledger == {"a.csv", "header_only.csv"}
    again = {r.status for r in load_files(spark, files, t).collect() if r.file in ("a.csv", "header_only.csv")}
    assert again == {"skipped"}
    assert fs.read_fact_table(spark, t.table).count() == 5
    assert fs.read_ledger(spark, t.ledger).count() == 2


def test_resume_after_stop_before_ledger(spark):
    files = landed(spark, [("landing/cc001", "a.csv", GOLDEN.encode()),
                           ("landing/cc001", "b.csv", GOLDEN.replace("100", "200").encode())])
    clean = targets(spark)
    load_files(spark, files, clean, initial_ledger=empty_ledger(spark))
    t = targets(spark)
    load_files(spark, files, t, initial_ledger=empty_ledger(spark), record=False)
    assert fs.read_ledger(spark, t.ledger).count() == 0
    load_files(spark, files, t, initial_ledger=empty_ledger(spark))
    a, b = fs.read_fact_table(spark, t.table), fs.read_fact_table(spark, clean.table)
    assert a.count() == 10
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    def names(x):
        return sorted(r.file_name for r in fs.read_ledger(spark, x.ledger).collect())

    assert names(t) == names(clean) == ["a.csv", "b.csv"]


def test_headers_bind_by_name_and_missing_columns_are_null(spark):
    t = targets(spark)
    files = landed(spark, [
        ("landing/cc001", "ab.csv", b"INDICE,NUMERO_COURT\n1,10\n"),
        ("landing/cc001", "ba.csv", b"NUMERO_COURT,INDICE\n20,2\n"),
        ("landing/cc001", "a.csv", b" Indice \n3\n"),
    ])
    load_files(spark, files, t, initial_ledger=empty_ledger(spark))
    got = sorted((r.indice, r.numero_court) for r in fs.read_fact_table(spark, t.table).collect())
    assert got == [(1, 10), (2, 20), (3, None)]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "cp1252"])
def test_encodings_give_the_same_text(spark, encoding):
    t = targets(spark)
    text = "INDICE,Nom Agent\n1,é € ’\n"
    files = landed(spark, [("landing/cc001", "x.csv", text.encode(encoding))])
    report = load_files(spark, files, t, initial_ledger=empty_ledger(spark)).first()
    assert report.encoding == encoding and report.status == "success"
    assert [r.nom_agent for r in fs.read_fact_table(spark, t.table).collect()] == ["é € ’"]


def test_late_invalid_byte_makes_a_file_cp1252(spark):
    t = targets(spark)
    body = b"INDICE,Nom Agent\n" + b"".join(b"%d,agent\n" % i for i in range(1, 2500)) + b"9999,caf\xe9\n"
    files = landed(spark, [("landing/cc001", "late.csv", body)])
    assert load_files(spark, files, t, initial_ledger=empty_ledger(spark)).first().encoding == "cp1252"
    got = fs.read_fact_table(spark, t.table).where(F.col("indice") == 9999).first()
    assert got.nom_agent == "café"


def test_daily_drop_found_and_not_found(spark):
    from callsift.plans import loading

    folder = f"{work_root(spark)}/test-daily-{uuid.uuid4().hex[:8]}"
    landed(spark, [
        ("landing/cc001", "2025-09-01_cc001_appels_entrants.csv", GOLDEN.encode()),
        ("landing/cc002", "2025-08-31_cc002_appels_entrants.csv", GOLDEN.encode()),
        ("landing/cc002/archive", "2025-09-01_cc002_appels_entrants.csv", GOLDEN.encode()),
    ]).write.parquet(f"{folder}/drop_files.parquet")
    empty_ledger(spark).write.parquet(f"{folder}/import_ledger.parquet")
    got = {r.folder: (r.file_name, r.status, r.rows) for r in loading.daily_drop_ingest(spark, folder, "2025-09-02").collect()}
    assert got == {
        "landing/cc001": ("2025-09-01_cc001_appels_entrants.csv", "success", 5),
        "landing/cc002": ("2025-09-01_cc002_appels_entrants.csv", "not_found", None),
    }
    remote = {r.folder: r.status for r in loading.remote_daily_drop_ingest(spark, folder, "2025-09-02").collect()}
    assert remote == {"landing/cc001": "success", "landing/cc002": "error"}


def test_utf16_with_a_trailing_odd_byte_still_loads(spark):
    t = targets(spark)
    data = "INDICE,Nom Agent\n1,é\n".encode("utf-16") + b"\x00"
    files = landed(spark, [("landing/cc001", "odd16.csv", data)])
    report = load_files(spark, files, t, initial_ledger=empty_ledger(spark)).first()
    assert (report.status, report.encoding) == ("success", "utf-16")
    assert [r.nom_agent for r in fs.read_fact_table(spark, t.table).collect()][0].startswith("é")


@pytest.mark.parametrize("profile,loaded", [("standard", 3), ("line_cut", 2)])
def test_ragged_rows_and_quarantine(spark, profile, loaded):
    t = targets(spark)
    rejects = f"{t.table}_rejects"
    files = landed(spark, [("landing/cc001", "r.csv", b"INDICE,NUMERO_COURT,RACCROCHAGE\n1,2,3\n4,5\n6,7,8,9\n\n")])
    report = load_files(spark, files, t, profile=profile, initial_ledger=empty_ledger(spark), rejects=rejects).first()
    assert (report.status, report.rows) == ("success", loaded)
    got = sorted((r.indice, r.numero_court, r.raccrochage) for r in fs.read_fact_table(spark, t.table).collect())
    want = [(1, 2, 3), (4, 5, None), (6, 7, 8)] if profile == "standard" else [(1, 2, 3), (4, 5, None)]
    assert got == want
    bad = [(r.source_file, r.raw_line, r.fields, r.reason) for r in spark.read.parquet(rejects).collect()]
    assert bad == [("r.csv", "6,7,8,9", 4, "too_many_fields")]


def test_keeping_the_comment(spark):
    t = targets(spark)
    extra = GOLDEN + "2025-09-02,09:00:00,0199000006,3000,1,2,3,1006,1,agent c,trop, de champs,x\n"
    files = landed(spark, [("landing/cc001", "c.csv", extra.encode())])
    report = load_files(spark, files, t, initial_ledger=empty_ledger(spark), include_comment=True).first()
    assert (report.status, report.rows) == ("success", 5)
    table = fs.read_fact_table(spark, t.table)
    assert table.columns.index("commentaire") == 11
    got = {r.indice: r.commentaire for r in table.collect()}
    assert got == {1001: "ok", 1002: "rappel, demain", 1003: "ligne 1\nligne 2", 1004: None, 1005: 'il a dit "non"'}
