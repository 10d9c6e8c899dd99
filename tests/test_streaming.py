"""Streams restarted part-way: nothing lost, nothing repeated, late copies recognised.

Staged lines are split by arrival time into Parquet files landing in a folder in two
waves; each wave is drained by an available-now run sharing one checkpoint.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import functions as F

from callsift.operators.cleaning import clean_calls
from callsift.operators.dedupe import first_staged_copies
from callsift.session import work_root
from callsift.streaming import staged as st


def waves(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "call_lines.parquet"))
    cut = lines.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = lines.where(F.unix_micros("landed_at") <= cut)
    late = lines.where(F.unix_micros("landed_at") > cut)
    return lines, early, late


def folders(spark):
    run = f"{work_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    return f"{run}/landing", f"{run}/out", f"{run}/_checkpoint"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_stream_restart(spark, sf001):
    lines, early, late = waves(spark, sf001)
    src, out, ckpt = folders(spark)
    early.repartition(3).write.parquet(f"{src}/wave1")
    schema = lines.schema
    st.run_to_end(st.clean_stream(st.read_stream(spark, f"{src}/wave1", schema), out, ckpt))
    first = spark.read.parquet(out).count()
    assert first == early.count()
    # A restart over the same folder with new files picks up only the new ones.
    late.repartition(2).write.mode("append").parquet(f"{src}/wave1")
    st.run_to_end(st.clean_stream(st.read_stream(spark, f"{src}/wave1", schema), out, ckpt))
    assert same(spark.read.parquet(out).select(*clean_calls(lines).columns), clean_calls(lines))


def land_in_order(df, folder, parts):
    """Write ``df`` as ``parts`` files in landed_at order, one landing after another."""
    bounds = df.select(F.percentile_approx(F.unix_micros("landed_at"), [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.unix_micros("landed_at") > lo)
        if hi is not None:
            part = part.where(F.unix_micros("landed_at") <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_dedupe_stream_recognises_late_copies(spark, sf001):
    lines, early, late = waves(spark, sf001)
    src, out, ckpt = folders(spark)
    land_in_order(early, src, 2)
    schema = lines.schema
    st.run_to_end(st.dedupe_stream(st.read_stream(spark, src, schema, max_files_per_trigger=1), out, ckpt))
    land_in_order(late, src, 2)
    st.run_to_end(st.dedupe_stream(st.read_stream(spark, src, schema, max_files_per_trigger=1), out, ckpt))
    want = first_staged_copies(lines).select("line_id", "source_file", "line_no", "landed_at")
    assert same(st.read_deduped(spark, out), want)


def test_dedupe_stream_writes_few_files_for_many_source_files(spark):
    src, out, ckpt = folders(spark)
    lines = spark.range(3000).selectExpr("id line_id", "concat('f', id % 600, '.csv') source_file", "id % 5 line_no", "timestamp_seconds(id) landed_at")
    lines.write.parquet(src)
    st.run_to_end(st.dedupe_stream(st.read_stream(spark, src, lines.schema), out, ckpt))
    assert len(spark.read.parquet(out).inputFiles()) <= 2 * st.SLICES
    assert same(st.read_deduped(spark, out), first_staged_copies(lines))


def test_calls_per_day_stream_counts_late_lines(spark, sf001):
    lines, early, late = waves(spark, sf001)
    src, out, ckpt = folders(spark)
    early.write.parquet(src)
    schema = lines.schema
    st.run_to_end(st.calls_per_day_stream(st.read_stream(spark, src, schema), out, ckpt))
    late.write.mode("append").parquet(src)
    st.run_to_end(st.calls_per_day_stream(st.read_stream(spark, src, schema), out, ckpt))
    want = clean_calls(lines).where("date_appel IS NOT NULL").groupBy("date_appel").agg(F.count(F.lit(1)).alias("calls"))
    assert same(spark.read.parquet(out), want)


def test_ingest_stream_restart_equals_batch_load(spark, sf001):
    from callsift.plans.ingest import LoadTargets, load_files
    from callsift.sinks import facts as fs

    files = spark.read.parquet(os.path.join(sf001, "drop_files.parquet"))
    ledger = spark.read.parquet(os.path.join(sf001, "import_ledger.parquet"))
    run = f"{work_root(spark)}/test-ingest-stream-{uuid.uuid4().hex[:8]}"
    land_in_order(files, f"{run}/landing", 3)
    streamed = LoadTargets.under(f"{run}/stream")
    schema = files.schema

    def drain():
        src = st.read_stream(spark, f"{run}/landing", schema, max_files_per_trigger=1)
        st.run_to_end(st.ingest_stream(src, streamed, f"{run}/_checkpoint", initial_ledger=ledger))

    drain()
    drain()  # a restart with nothing new loads nothing
    batch = LoadTargets.under(f"{run}/batch")
    load_files(spark, files, batch, initial_ledger=ledger)
    assert same(fs.read_fact_table(spark, streamed.table), fs.read_fact_table(spark, batch.table))
    names = sorted(r.file_name for r in fs.read_ledger(spark, streamed.ledger).collect())
    assert names == sorted(r.file_name for r in fs.read_ledger(spark, batch.ledger).collect())
