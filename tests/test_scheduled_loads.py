"""Loads that build on one another: daily and folder loads, stops at any step, redelivered files.

File contents written out below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callsift.plans import loading, streams
from callsift.plans.ingest import load_files
from callsift.plans.scheduled import daily_load, folder_load
from callsift.sinks import facts as fs
from callsift.streaming import staged as st
from test_files_bruteforce import by_landing, landed as landed_rows, ledger_names, norm, python_load, table_rows
from test_loads import GOLDEN, T0, empty_ledger, landed, targets
from test_streaming import land_in_order

FOLDERS = ["sf0.001", "odd"]


def scheduled(data_dir):
    """The schedule in plain Python, day by day."""
    files, known, rows = by_landing(landed_rows(data_dir)), ledger_names(data_dir), {}

    def attempt(f):
        if f["file_name"] not in known and (loaded := python_load(f)) is not None:
            known.add(f["file_name"])
            rows[f["file_name"]] = loaded

    day, last = files[0]["landed_at"].date(), files[-1]["landed_at"].date()
    while day <= last:
        for folder in {f["folder"] for f in files}:
            parts = folder.split("/")
            name = f"{day - dt.timedelta(days=1)}_{parts[-1]}_appels_entrants.csv"
            copies = [f for f in files if (f["folder"], f["file_name"]) == (folder, name) and f["landed_at"].date() <= day]
            if len(parts) == 2 and copies:
                attempt(copies[0])
        day += dt.timedelta(days=1)
    tried = set()
    for f in files:
        if f["file_name"].endswith(".csv") and f["file_name"] not in tried:
            tried.add(f["file_name"])
            attempt(f)
    return [r for r in table_rows(data_dir, "call_facts") if r[-1] not in rows] + [r for loaded in rows.values() for r in loaded]


@pytest.mark.parametrize("folder", FOLDERS)
def test_schedule_matches_plain_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert norm(map(tuple, loading.scheduled_loads(spark, d).collect())) == norm(scheduled(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_good_delivery_matches_plain_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    known, want = ledger_names(d), []
    for f in by_landing(landed_rows(d, "remote_drops")):
        if f["file_name"].lower().endswith(".csv") and f["file_name"] not in known:
            if (rows := python_load(f, line_cut=True)) is not None:
                known.add(f["file_name"])
                want += rows
    assert norm(map(tuple, streams.incremental_raw_drop_ingest(spark, d).collect())) == norm(want)


def test_arrivals_may_come_in_any_number_of_batches(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    drops = spark.read.parquet(os.path.join(d, "remote_drops.parquet"))
    ledger = spark.read.parquet(os.path.join(d, "import_ledger.parquet"))
    t = targets(spark)
    folder = f"{t.table}-landing"
    land_in_order(drops, folder, 4)
    for _ in range(2):  # the second run finds nothing new
        source = st.read_stream(spark, folder, drops.schema, max_files_per_trigger=1)
        st.run_to_end(st.ingest_stream(source, t, f"{t.table}-checkpoint", ledger, profile="line_cut", next_copy=True))
    got, want = fs.read_fact_table(spark, t.table), streams.incremental_raw_drop_ingest(spark, d)
    assert norm(map(tuple, got.collect())) == norm(map(tuple, want.collect()))


def indices(spark, t):
    return sorted(r.indice for r in fs.read_fact_table(spark, t.table).collect())


@pytest.mark.parametrize("step", ["write_load", "rows_per_loaded_file", "record_load"])
def test_a_stop_at_any_step_loses_and_repeats_nothing(spark, monkeypatch, step):
    """The file is sent again with other dates before the retry."""
    t = targets(spark)
    first = landed(spark, [("landing/cc001", "a.csv", b"DATE_APPEL,INDICE\n2025-01-01,1\n2025-01-02,2\n")])
    again = landed(spark, [("landing/cc001", "a.csv", b"DATE_APPEL,INDICE\n2025-03-01,1\n2025-03-02,2\n")])
    old = landed(spark, [("landing/cc001", "old.csv", b"INDICE\n9\n")])
    load_files(spark, old, t, initial_ledger=empty_ledger(spark))
    whole = getattr(fs, step)

    def stop(*args, **kwargs):
        if step != "record_load":
            whole(*args, **kwargs)
        else:  # the part is written, its marker is not
            args[3].withColumn("imported_at", F.current_timestamp()).write.parquet(f"{args[1]}/{args[2]}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(fs, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load_files(spark, first, t)
    assert indices(spark, t) == [9]
    assert load_files(spark, again, t).first().status == "success"
    assert indices(spark, t) == [1, 2, 9]
    assert {r.date_appel.month for r in fs.read_fact_table(spark, t.table).where("indice < 9").collect()} == {3}
    assert sorted(r.file_name for r in fs.read_ledger(spark, t.ledger).collect()) == ["a.csv", "old.csv"]


def test_a_stop_while_the_ledger_begins_loses_no_name(spark, monkeypatch):
    t = targets(spark)
    names = spark.createDataFrame([("a.csv", T0)], "file_name string, imported_at timestamp")
    files = landed(spark, [("landing/cc001", "a.csv", GOLDEN.encode())])
    with monkeypatch.context() as m:
        m.setattr(fs, "write_small_text", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_files(spark, files, t, initial_ledger=names)
    assert [r.status for r in load_files(spark, files, t, initial_ledger=names).collect()] == ["skipped"]


def test_daily_loads_continue_from_one_another(spark):
    t = targets(spark)
    name = "2025-09-01_cc001_appels_entrants.csv"
    files = landed(spark, [
        ("landing/cc001", name, b"INDICE\n1\n"),
        ("landing/cc001", name, b"INDICE\n2\n"),
        ("landing/cc002", "2025-09-01_cc002_appels_entrants.csv", b""),
        ("landing/cc002", "late.csv", b"INDICE,SEMAINE\n3,99\n"),
    ])
    outcome = lambda df: {(r.folder, r.status, r.rows) for r in df.collect()}
    first = daily_load(spark, files, t, "2025-09-02", initial_ledger=empty_ledger(spark))
    assert outcome(first) == {("landing/cc001", "success", 1), ("landing/cc002", "error", None)}
    assert outcome(daily_load(spark, files, t, "2025-09-02")) == {("landing/cc001", "skipped", None), ("landing/cc002", "error", None)}
    assert outcome(daily_load(spark, files, t, "2025-09-01", landed_by_day=True)) == {(f"landing/cc00{i}", "not_found", None) for i in (1, 2)}
    done = {r.folder: (r.files, r.success, r.skipped, r.error, r.rows) for r in folder_load(spark, files, t).collect()}
    assert done == {"landing/cc001": (2, 0, 2, 0, 0), "landing/cc002": (2, 1, 0, 1, 1)}
    assert indices(spark, t) == [1, 3]


def test_a_batch_that_runs_again_keeps_its_report(spark):
    t = targets(spark)
    files = landed(spark, [("landing/cc001", "a.csv", GOLDEN.encode())])
    folder = f"{t.table}-landing"
    files.write.parquet(folder)
    for checkpoint in ("first", "second"):  # a lost checkpoint makes the batch run again
        st.run_to_end(st.ingest_stream(st.read_stream(spark, folder, files.schema), t, f"{t.table}-{checkpoint}"))
    assert [r.status for r in spark.read.parquet(t.report).collect()] == ["success"]
    assert len(indices(spark, t)) == 5
