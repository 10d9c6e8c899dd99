"""Streaming jobs run against a data folder's tables.

Each reads its table as a file stream, drains it with an available-now trigger, and
returns the resulting table read back. Checkpoints and outputs go to a fresh run folder
under the shared work root; running the same stream again with the same folders picks
up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.plans import staged
from callsift.plans.ingest import LoadTargets
from callsift.profiles import LINE_CUT
from callsift.session import new_run_dir
from callsift.sources import tables
from callsift.streaming import staged as st


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.table_path(data_dir, "call_lines")
    return st.read_stream(spark, path, spark.read.parquet(path).schema)


def streaming_clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines cleaned as they land into a clean table, each line once."""
    run = new_run_dir(spark, "streaming_clean_calls")
    st.run_to_end(st.clean_stream(_lines_stream(spark, data_dir), f"{run}/clean", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/clean")


def streaming_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-staged copies dropped on the fly, keeping each record's first arrival."""
    run = new_run_dir(spark, "streaming_dedupe_lines")
    st.run_to_end(st.dedupe_stream(_lines_stream(spark, data_dir), f"{run}/kept", f"{run}/_checkpoint"))
    return st.read_deduped(spark, f"{run}/kept")


def streaming_calls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of cleaned calls per call date as lines land, late ones included."""
    run = new_run_dir(spark, "streaming_calls_per_day")
    st.run_to_end(st.calls_per_day_stream(_lines_stream(spark, data_dir), f"{run}/counts", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/counts").select("date_appel", F.col("calls").cast("bigint"))


def _load_arriving(spark: SparkSession, data_dir: str, job: str, table: str, **options) -> DataFrame:
    run = new_run_dir(spark, job)
    targets = LoadTargets.under(run)
    path = tables.table_path(data_dir, table)
    files = st.read_stream(spark, path, spark.read.parquet(path).schema)
    ledger = tables.import_ledger(spark, data_dir)
    st.run_to_end(st.ingest_stream(files, targets, f"{run}/_checkpoint", initial_ledger=ledger, **options))
    return st.read_facts(spark, targets)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files picked up as they arrive, each loaded exactly once."""
    return _load_arriving(spark, data_dir, "incremental_ingest", "drop_files")


def incremental_raw_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files from the remote host picked up as they arrive (line_cut profile); of each name the first good delivery is loaded."""
    return _load_arriving(spark, data_dir, "incremental_raw_drop_ingest", "remote_drops", profile=LINE_CUT, next_copy=True)


# SQL stating what each stream holds once all input has arrived (DuckDB dialect).

STREAMING_CLEAN_CALLS_SQL = staged.CLEAN_CALLS_SQL
STREAMING_DEDUPE_LINES_SQL = (
    f"SELECT line_id, source_file, line_no, landed_at FROM ({staged.DEDUPE_STAGED_LINES_SQL})"
)
STREAMING_CALLS_PER_DAY_SQL = (
    f"SELECT date_appel, count(*) AS calls FROM ({staged.CLEAN_CALLS_SQL}) WHERE date_appel IS NOT NULL GROUP BY 1"
)
