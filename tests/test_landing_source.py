"""Reading a landing directory: which files are picked, names decoded, empty files kept.

All files are made up and written to a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile

from callsift.plans.ingest import LoadTargets, load_files
from callsift.schema import LEDGER_SCHEMA
from callsift.sinks import facts as fs
from callsift.sources.landing import read_landing


def make_landing():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "sub"))
    files = {
        "a.csv": b"INDICE\n1\n",
        "B.CSV": b"INDICE\n2\n",
        "notes.txt": b"not a call file",
        "sub/c.csv": b"INDICE\n3\n",
        "empty.csv": b"",
        "a b+é%.csv": b"INDICE\n4\n",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    return root


def test_read_landing_picks_csv_files_directly_inside(spark):
    root = make_landing()
    df = read_landing(spark, root)
    got = {r.file_name: (r.length, bytes(r.content)) for r in df.collect()}
    assert set(got) == {"a.csv", "B.CSV", "empty.csv", "a b+é%.csv"}
    assert got["empty.csv"] == (0, b"")
    assert got["a b+é%.csv"][1] == b"INDICE\n4\n"
    assert {r.folder.rstrip("/").rsplit("/", 1)[-1] for r in df.collect()} == {os.path.basename(root)}
    assert df.select("file_id").distinct().count() == 4


def test_read_landing_lower_case_glob_and_recursion(spark):
    root = make_landing()
    assert {r.file_name for r in read_landing(spark, root, glob="*.csv").collect()} == {"a.csv", "empty.csv", "a b+é%.csv"}
    assert "c.csv" in {r.file_name for r in read_landing(spark, root, recursive=True).collect()}


def test_load_from_a_landing_directory(spark):
    root = make_landing()
    t = LoadTargets.under(os.path.join(root, "_out"))
    report = {r.file: r.status for r in load_files(
        spark, read_landing(spark, root), t, initial_ledger=spark.createDataFrame([], LEDGER_SCHEMA)).collect()}
    assert report == {"a.csv": "success", "B.CSV": "success", "empty.csv": "error", "a b+é%.csv": "success"}
    assert sorted(r.indice for r in fs.read_fact_table(spark, t.table).collect()) == [1, 2, 4]
    assert {r.file_name for r in fs.read_ledger(spark, t.ledger).collect()} == {"a.csv", "B.CSV", "a b+é%.csv"}


def test_ingest_paths_twice_loads_once(spark):
    from callsift.plans.ingest import ingest_paths

    root = make_landing()
    t = LoadTargets.under(os.path.join(root, "_out"))
    first = {r.file: r.status for r in ingest_paths(spark, [root, os.path.join(root, "sub")], t).collect()}
    assert first["c.csv"] == "success" and first["empty.csv"] == "error"
    again = {r.file: r.status for r in ingest_paths(spark, root, t).collect()}
    assert again == {"a.csv": "skipped", "B.CSV": "skipped", "a b+é%.csv": "skipped", "empty.csv": "error"}
    assert sorted(r.indice for r in fs.read_fact_table(spark, t.table).collect()) == [1, 2, 3, 4]
