"""Load jobs run against a data folder's tables.

Each job loads ``drop_files`` (or ``call_lines``) into its own fact table, ledger and
report under a fresh run folder in the shared work root, starting from the folder's
``import_ledger``, and returns what the job produced, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import cleaning
from callsift.plans import staged as staged_sql
from callsift.operators.dedupe import first_staged_copies
from callsift.operators.files import is_csv_name, is_site_folder, utc_date
from callsift.plans.ingest import LoadTargets, load_files, report_columns
from callsift.plans.recovery import RECOVERED_SCHEMA, recover_files
from callsift.plans.scheduled import daily_load, folder_load
from callsift.profiles import LINE_CUT, STANDARD
from callsift.schema import CLEAN_CALL_COLUMNS, COMMENT_COLUMN, FACT_COLUMNS, FACT_WITH_COMMENT_SCHEMA
from callsift.session import new_run_dir
from callsift.sinks import facts as fs
from callsift.sources import tables


def _run(spark: SparkSession, data_dir: str, job: str, profile=STANDARD, candidates=None, record=True):
    targets = LoadTargets.under(new_run_dir(spark, job))
    report = load_files(
        spark,
        tables.drop_files(spark, data_dir),
        targets,
        profile=profile,
        initial_ledger=tables.import_ledger(spark, data_dir),
        candidates=candidates,
        record=record,
    )
    return targets, report


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every new landed CSV file once (standard profile); the rows it added."""
    targets, _ = _run(spark, data_dir, "ingest_files")
    return fs.read_fact_table(spark, targets.table)


def ingest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files lying directly in each site landing folder (not sub-folders)."""
    cand = is_site_folder("folder") & is_csv_name("file_name")
    targets, _ = _run(spark, data_dir, "ingest_path", candidates=cand)
    return fs.read_fact_table(spark, targets.table)


def ingest_raw_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every new landed file with the line_cut profile; the rows it added."""
    targets, _ = _run(spark, data_dir, "ingest_raw_drop", profile=LINE_CUT)
    return fs.read_fact_table(spark, targets.table)


def ingest_with_comments(spark: SparkSession, data_dir: str, encoding: str | None = None) -> DataFrame:
    """Load every new landed CSV file with the agents' comments; slashed dates are day first.

    Records with more fields than their header go to a table of rejects beside the facts.
    """
    run = new_run_dir(spark, "ingest_with_comments")
    targets = LoadTargets.under(run)
    load_files(
        spark,
        tables.drop_files(spark, data_dir),
        targets,
        initial_ledger=tables.import_ledger(spark, data_dir),
        dayfirst=True,
        rejects=f"{run}/rejects",
        include_comment=True,
        encoding=encoding,
    )
    rows = fs.read_fact_table(spark, targets.table, FACT_WITH_COMMENT_SCHEMA)
    return rows.select(*CLEAN_CALL_COLUMNS, COMMENT_COLUMN, "source_file")


def recover_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files whose header an ordinary load refuses; the rows it added."""
    targets = LoadTargets.under(new_run_dir(spark, "recover_rejected_files"))
    recover_files(spark, tables.drop_files(spark, data_dir), targets, initial_ledger=tables.import_ledger(spark, data_dir))
    return fs.read_fact_table(spark, targets.table, RECOVERED_SCHEMA)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate CSV file: success, skipped or error, with rows and encoding."""
    _, report = _run(spark, data_dir, "load_report")
    return report_columns(report)


def ledger_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The import ledger after a standard load: old names kept, new files added once."""
    targets, _ = _run(spark, data_dir, "ledger_record")
    return fs.read_ledger(spark, targets.ledger)


def folder_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every lower-case .csv file of every folder; per-folder outcome counts."""
    targets = LoadTargets.under(new_run_dir(spark, "folder_backfill"))
    ledger = tables.import_ledger(spark, data_dir)
    return folder_load(spark, tables.drop_files(spark, data_dir), targets, initial_ledger=ledger)


def daily_drop_ingest(spark: SparkSession, data_dir: str, as_of="2025-12-01") -> DataFrame:
    """Per site, load the file named for the day before ``as_of`` (standard profile)."""
    targets = LoadTargets.under(new_run_dir(spark, "daily_drop_ingest"))
    ledger = tables.import_ledger(spark, data_dir)
    outcome = daily_load(spark, tables.drop_files(spark, data_dir), targets, as_of, initial_ledger=ledger)
    return outcome.drop("as_of", "message")


def remote_daily_drop_ingest(spark: SparkSession, data_dir: str, as_of="2025-12-01") -> DataFrame:
    """Per site, load the day-before file with the line_cut profile; absent is an error."""
    targets = LoadTargets.under(new_run_dir(spark, "remote_daily_drop_ingest"))
    files, ledger = tables.drop_files(spark, data_dir), tables.import_ledger(spark, data_dir)
    outcome = daily_load(spark, files, targets, as_of, profile=LINE_CUT, missing_status="error", initial_ledger=ledger)
    return outcome.drop("as_of")


def scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a fact table up to date as a scheduler does: a load every morning, then one of all folders.

    The table and ledger begin with what the data folder's ``call_facts`` and
    ``import_ledger`` hold; returns the whole table at the end.
    """
    run = new_run_dir(spark, "scheduled_loads")
    targets = LoadTargets.under(run)
    files = tables.drop_files(spark, data_dir)
    fs.seed(spark, targets.table, targets.ledger, tables.import_ledger(spark, data_dir), tables.call_facts(spark, data_dir))
    first, last = files.agg(F.min(utc_date("landed_at")), F.max(utc_date("landed_at"))).first()
    if first is not None:
        daily = LoadTargets(targets.table, targets.ledger, f"{run}/daily_files")
        daily_load(spark, files, daily, first, last, landed_by_day=True).write.parquet(f"{run}/daily_report")
        backfill = LoadTargets(targets.table, targets.ledger, f"{run}/backfill_files")
        folder_load(spark, files, backfill).write.parquet(f"{run}/backfill_report")
    return fs.read_fact_table(spark, targets.table)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load stopped after writing rows but before recording files, then re-run.

    The first pass writes every tried file's rows without recording any file, as a run
    killed before its ledger step would. The re-run finds none of them in the ledger, loads
    them anew and records them; the rows of the first pass never count.
    """
    targets = LoadTargets.under(new_run_dir(spark, "resume_interrupted_load"))
    files = tables.drop_files(spark, data_dir)
    ledger = tables.import_ledger(spark, data_dir)
    load_files(spark, files, targets, initial_ledger=ledger, record=False)
    load_files(spark, files, targets, initial_ledger=ledger, record=True)
    return fs.read_fact_table(spark, targets.table)


def _clean_staged(lines: DataFrame) -> DataFrame:
    return cleaning.clean_calls(lines, STANDARD, keep=("source_file",)).select(*FACT_COLUMNS)


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean staged lines and append them to a new partitioned fact table; read back."""
    table = f"{new_run_dir(spark, 'bulk_append')}/call_facts"
    rows = _clean_staged(tables.call_lines(spark, data_dir))
    fs.write_fact_rows(spark, rows, table)
    return fs.read_fact_table(spark, table)


def _upsert_files(spark: SparkSession, data_dir: str, job: str, new_lines: DataFrame) -> DataFrame:
    """The fact table once the files of ``new_lines`` (de-duplicated and cleaned) replaced their earlier rows."""
    targets = LoadTargets.under(new_run_dir(spark, job))
    fs.seed(spark, targets.table, targets.ledger, tables.import_ledger(spark, data_dir), tables.call_facts(spark, data_dir))
    load_id = fs.new_load_id()
    fs.write_load(spark, _clean_staged(first_staged_copies(new_lines)), targets.table, targets.ledger, load_id)
    fs.record_load(spark, targets.ledger, load_id, new_lines.select(F.col("source_file").alias("file_name")))
    return fs.read_fact_table(spark, targets.table)


def load_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged lines of files not yet imported into the facts, replacing partial rows.

    New files are staged file names not in the ledger; after their rows are written
    they are recorded, so a re-run finds nothing new.
    """
    names = tables.import_ledger(spark, data_dir).select(F.col("file_name").alias("source_file")).distinct()
    new_lines = tables.call_lines(spark, data_dir).join(names, "source_file", "left_anti")
    return _upsert_files(spark, data_dir, "load_staged_lines", new_lines)


def reload_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by file: every staged file's cleaned lines replace that file's fact rows."""
    return _upsert_files(spark, data_dir, "reload_resent_files", tables.call_lines(spark, data_dir))


def jdbc_append(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "call_facts") -> DataFrame:
    """Clean staged lines and append them to a database table over JDBC; read back.

    Without ``url`` an in-process Derby database in memory is used, which only this
    Spark process can see.
    """
    from callsift.sinks.jdbc import append_jdbc, read_jdbc

    rows = _clean_staged(tables.call_lines(spark, data_dir))
    if url is None:
        url = f"jdbc:derby:memory:{new_run_dir(spark, 'jdbc').rsplit('/', 1)[-1].replace('-', '_')};create=true"
    append_jdbc(rows, url, table)
    return read_jdbc(spark, url, table)


# SQL stating the merged fact tables (DuckDB dialect), over the tables as views by name.

_FACTS = ", ".join(FACT_COLUMNS)


def _merge_sql(replaced: str) -> str:
    firsts = (
        "SELECT * EXCLUDE (copy_no) FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no "
        f"ORDER BY landed_at, line_id) AS copy_no FROM call_lines WHERE source_file IN ({replaced})) WHERE copy_no = 1"
    )
    cleaned = staged_sql.clean_calls_sql(f"({firsts})")
    return (
        f"SELECT {_FACTS} FROM call_facts WHERE source_file NOT IN ({replaced}) "
        f"UNION ALL SELECT {_FACTS} FROM ({cleaned})"
    )


LOAD_STAGED_LINES_SQL = _merge_sql(
    "SELECT DISTINCT source_file FROM call_lines WHERE source_file NOT IN (SELECT file_name FROM import_ledger)"
)
RELOAD_RESENT_FILES_SQL = _merge_sql("SELECT DISTINCT source_file FROM call_lines")

BULK_APPEND_SQL = f"SELECT {_FACTS} FROM ({staged_sql.clean_calls_sql()})"
JDBC_APPEND_SQL = BULK_APPEND_SQL
