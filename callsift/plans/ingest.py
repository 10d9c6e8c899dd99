"""Loading landed call files into the fact table, each file once.

``load_files`` is the whole load as one distributed job:

1. Decide per file, on metadata alone: a name already in the ledger is skipped, and
   among files sharing a name only the earliest landed (then smallest id) is tried.
2. Read the bytes of tried files only and check each header.
3. Bind every record's fields to the table columns by sanitised header name, clean
   them with the profile, and add them to the table as rows of this load.
4. Count them in the table, write the per-file load report, then record the load and its
   successful files in the ledger.

The ledger is the commit marker. Rows of a run that stopped before step 4 never count, and
the next run loads their files anew. A file that fails is reported with its reason and does
not stop the others.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.operators import cleaning
from callsift.operators import parsing as po
from callsift.operators.files import is_csv_name
from callsift.operators.partitioning import MAX_BROADCAST_IDS, semi_join_bounded, spread
from callsift.profiles import STANDARD, Profile, get_profile
from callsift.schema import (
    COMMENT_COLUMN,
    FACT_COLUMNS,
    FACT_SCHEMA,
    FACT_WITH_COMMENT_COLUMNS,
    FACT_WITH_COMMENT_SCHEMA,
    LOAD_REPORT_SCHEMA,
    RAW_CALL_COLUMNS,
)
from callsift.sinks import facts as fs


@dataclass(frozen=True)
class LoadTargets:
    """Where a load writes: the fact table, the import ledger and the load report."""

    table: str
    ledger: str
    report: str

    @classmethod
    def under(cls, folder: str) -> LoadTargets:
        return cls(table=f"{folder}/call_facts", ledger=f"{folder}/import_ledger", report=f"{folder}/load_report")


def load_decisions(
    files: DataFrame,
    ledger: DataFrame,
    candidates: Column | None = None,
    tried_before: DataFrame | None = None,
    all_copies: bool = False,
) -> DataFrame:
    """Per candidate file: whether it is tried or skipped, from metadata only.

    A name in the ledger, or in ``tried_before`` (names an earlier run already tried),
    is skipped, and so are later copies of a name unless ``all_copies``. The window runs
    over file names, whose groups hold the few copies of one name.
    """
    cand = is_csv_name("file_name") if candidates is None else candidates
    meta = files.where(cand).select("file_id", "folder", "file_name", "landed_at", "length")
    known = ledger.select("file_name")
    if tried_before is not None:
        known = known.unionByName(tried_before.select("file_name"))
    names = known.distinct().withColumn("_in_ledger", F.lit(True))
    first = Window.partitionBy("file_name").orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_id").asc())
    ranked = meta.withColumn("_rank", F.row_number().over(first)).join(names, "file_name", "left")
    tried = ((F.col("_rank") == 1) | F.lit(all_copies)) & F.col("_in_ledger").isNull()
    return ranked.select("file_id", "folder", "file_name", "landed_at", "length", tried.alias("tried"))


def landed_within(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Files that landed in the time span of the wanted ones: a filter that reaches the scan of their bytes.

    The span is a day wider at both ends, so that no change of clocks can cut it short.
    """
    day = F.expr("interval 1 day")
    span = wanted.agg((F.min("landed_at") - day).alias("first"), (F.max("landed_at") + day).alias("last")).first()
    landed = F.col("landed_at")
    if span["first"] is None:
        return files.where(landed.isNull())
    return files.where(landed.isNull() | ((landed >= F.lit(span["first"])) & (landed <= F.lit(span["last"]))))


def parse_tried(files: DataFrame, decisions: DataFrame, profile: Profile, keep_comment: bool = False) -> DataFrame:
    """Tried files parsed, with the reason each one cannot load (NULL when it can)."""
    tried = decisions.where("tried")
    near = landed_within(files, tried)
    content = semi_join_bounded(near, tried.select("file_id"), "file_id", MAX_BROADCAST_IDS).select(
        "file_id", "file_name", "length", "content"
    )
    parsed = po.parse_files(spread(content), profile)
    check = po.header_problem(F.col("header"), keep_comment=keep_comment)
    problem = F.when(F.col("length") == 0, F.lit("empty file")).otherwise(check)
    return parsed.withColumn("problem", problem)


def fact_rows(parsed: DataFrame, profile: Profile, dayfirst: bool = False, keep_comment: bool = False) -> DataFrame:
    """Clean fact rows of every loadable file, ``source_file`` = its base name."""
    columns = RAW_CALL_COLUMNS + ((COMMENT_COLUMN,) if keep_comment else ())
    loadable = parsed.where(F.col("problem").isNull()).withColumnRenamed("file_name", "source_file")
    raw = po.bind_by_name(loadable, columns=columns, keep=("source_file",))
    cleaned = cleaning.clean_calls(raw, profile, dayfirst=dayfirst, keep=("source_file",), keep_comment=keep_comment)
    return cleaned.select(*(FACT_WITH_COMMENT_COLUMNS if keep_comment else FACT_COLUMNS))


def long_rows(files: DataFrame, decisions: DataFrame, profile: Profile) -> DataFrame:
    """Records with more fields than their header, of tried files whose header loads.

    Parsed without dropping long rows, so that a profile which drops them still shows
    what it dropped.
    """
    keep_all = Profile(**{**profile.__dict__, "drop_long_rows": False})
    parsed = parse_tried(files, decisions, keep_all).where(F.col("problem").isNull())
    records = po.explode_records(parsed, keep=("file_id", "file_name"))
    return records.where(F.col("n_fields") > F.size("header")).select(
        F.col("file_name").alias("source_file"),
        "record_no",
        "raw_line",
        F.col("n_fields").alias("fields"),
        F.lit("too_many_fields").alias("reason"),
    )


def first_loadable(decisions: DataFrame, checked: DataFrame) -> DataFrame:
    """Decisions under which a file that cannot load gives way to the next copy of its name.

    ``checked`` tells the problem of every copy. Copies up to the first loadable one are
    tried, later ones skipped.
    """
    order = Window.partitionBy("file_name").orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_id").asc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    loadable = F.col("tried") & F.col("problem").isNull()
    joined = decisions.join(checked.select("file_id", "problem"), "file_id", "left")
    earlier = F.coalesce(F.max(loadable).over(before), F.lit(False))
    return joined.withColumn("tried", F.col("tried") & ~earlier).select(*decisions.columns)


def load_report(decisions: DataFrame, checked: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per candidate file: status, rows loaded, encoding and message.

    ``checked`` holds the encoding and problem of tried files, ``counts`` the rows loaded
    under each file name.
    """
    joined = decisions.join(checked.select("file_id", "encoding", "problem"), "file_id", "left").join(
        counts.select(F.col("source_file").alias("file_name"), "rows"), "file_name", "left"
    )
    status = (
        F.when(~F.col("tried"), F.lit("skipped"))
        .when(F.col("problem").isNotNull(), F.lit("error"))
        .otherwise(F.lit("success"))
    )
    return joined.select(
        "file_id",
        F.col("file_name").alias("file"),
        status.alias("status"),
        F.when(status == "success", F.coalesce("rows", F.lit(0))).cast("bigint").alias("rows"),
        F.when(F.col("tried"), F.col("encoding")).alias("encoding"),
        F.when(status == "error", F.col("problem")).alias("message"),
        "folder",
    )


def load_files(
    spark: SparkSession,
    files: DataFrame,
    targets: LoadTargets,
    profile: str | Profile = STANDARD,
    initial_ledger: DataFrame | None = None,
    candidates: Column | None = None,
    record: bool = True,
    dayfirst: bool = False,
    tried_before: DataFrame | None = None,
    rejects: str | None = None,
    include_comment: bool = False,
    initial_facts: DataFrame | None = None,
    next_copy: bool = False,
    encoding: str | None = None,
) -> DataFrame:
    """Load new landed files into the fact table; return the per-file load report.

    ``files`` is a landed-file table (see ``sources.landing``). ``candidates`` narrows
    which files are considered (default: names ending in .csv, any case). The first load
    into a table takes over the names and rows there are already (``initial_ledger``,
    ``initial_facts``); rows of a file that a load then records give way to the load's. With
    ``record=False`` rows are written but files are not recorded, as a run stopped
    before its ledger step would leave them. With ``rejects``, records of loadable
    files that have more fields than their header are also written there, with their
    raw text and a reason, whether the profile truncates or drops them.

    ``include_comment`` keeps a comment column (any case) in a table whose schema has
    ``commentaire``; free text may hold separators, so long rows are then dropped. With
    ``next_copy``, a file that cannot load gives way to the next file of its name. All files
    are read in the ``encoding`` given, if any; otherwise each one's bytes decide.
    """
    profile = get_profile(profile)
    if include_comment:
        profile = replace(profile, drop_long_rows=True)
    if encoding is not None:
        profile = replace(profile, encoding=encoding)
    schema = FACT_WITH_COMMENT_SCHEMA if include_comment else FACT_SCHEMA
    fs.seed(spark, targets.table, targets.ledger, initial_ledger, initial_facts, schema)
    ledger = fs.read_ledger(spark, targets.ledger)
    load_id = fs.new_load_id()

    # What is kept between the steps is a few values for each file, never its text.
    decisions = load_decisions(files, ledger, candidates, tried_before, all_copies=next_copy).persist(StorageLevel.MEMORY_AND_DISK)
    # When every file is skipped (a repeat run), decided on metadata alone, no bytes are
    # read and nothing is written to the table.
    tried_any = not decisions.where("tried").isEmpty()
    parsed = parse_tried(files, decisions, profile, include_comment)
    checked = parsed.select("file_id", "encoding", "problem").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if next_copy:
            decisions = first_loadable(decisions, checked)
        if tried_any:
            loadable = decisions.where("tried").join(checked.where("problem is null"), "file_id", "left_semi")
            if not loadable.isEmpty():
                rows = fact_rows(parse_tried(files, loadable, profile, include_comment), profile, dayfirst, include_comment)
                fs.write_load(spark, rows, targets.table, targets.ledger, load_id, schema)
                if rejects is not None:
                    long_rows(files, loadable, profile).write.mode("append").parquet(rejects)
        report = load_report(decisions, checked, fs.rows_per_loaded_file(spark, targets.table, load_id))
        report.write.mode("overwrite").parquet(targets.report)
    finally:
        checked.unpersist()
        decisions.unpersist()

    written = spark.read.schema(report.schema).parquet(targets.report)
    loaded = written.where(F.col("status") == "success").select(F.col("file").alias("file_name"))
    if record and tried_any and not loaded.isEmpty():
        fs.record_load(spark, targets.ledger, load_id, loaded)
    return written


def report_columns(report: DataFrame) -> DataFrame:
    return report.select(*[f.name for f in LOAD_REPORT_SCHEMA.fields])


def ingest_paths(
    spark: SparkSession,
    paths: str | list[str],
    targets: LoadTargets,
    profile: str | Profile = STANDARD,
    recursive: bool = False,
    glob: str | None = None,
    **options,
) -> DataFrame:
    """Load the CSV files of one or more landing directories; return the load report.

    Files directly inside each directory are taken (all of its tree when
    ``recursive``), names ending in .csv in any case unless ``glob`` says otherwise.
    Other options are those of ``load_files``.
    """
    from callsift.sources.landing import CSV_ANY_CASE, read_landing

    uris = [paths] if isinstance(paths, str) else list(paths)
    frames = [read_landing(spark, u, glob=glob or CSV_ANY_CASE, recursive=recursive) for u in uris]
    return load_files(spark, reduce(DataFrame.unionByName, frames), targets, profile=profile, **options)
