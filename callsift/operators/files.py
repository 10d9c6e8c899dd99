"""File-level operators over a table of landed files.

A landed-file table has one row per file: ``file_id``, ``folder``, ``file_name`` (base
name), ``landed_at``, ``length`` and ``content`` (the bytes). ``sources.landing`` builds
one from a landing directory; the operators here never read ``content`` unless they
need it, so Parquet column pruning keeps listings cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.partitioning import MAX_BROADCAST_NAMES, semi_join_bounded

SITE_FOLDER = r"^landing/[^/]+$"
_DATED_NAME = r"^(\d{4}-\d{2}-\d{2})"
_MICROS_PER_DAY = 86_400_000_000


def is_csv_name(name: Column | str, case_sensitive: bool = False) -> Column:
    """File name ending in '.csv' (any case unless ``case_sensitive``)."""
    c = F.col(name) if isinstance(name, str) else name
    return c.endswith(".csv") if case_sensitive else F.lower(c).endswith(".csv")


def is_site_folder(folder: Column | str = "folder") -> Column:
    """A site landing folder: 'landing/' followed by one segment, no sub-folder."""
    c = F.col(folder) if isinstance(folder, str) else folder
    return c.rlike(SITE_FOLDER)


def file_path(folder: str = "folder", name: str = "file_name") -> Column:
    return F.concat(F.col(folder), F.lit("/"), F.col(name))


def name_date(name: Column | str = "file_name") -> Column:
    """The date a file name starts with (YYYY-MM-DD), NULL when it has none."""
    c = F.col(name) if isinstance(name, str) else name
    txt = F.regexp_extract(c, _DATED_NAME, 1)
    return F.when(txt != "", F.try_to_date(txt, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def landing_listing(files: DataFrame) -> DataFrame:
    """Every landed file with its path, size and arrival time; contents are not read."""
    return files.select(
        "file_id", file_path().alias("path"), "folder", "file_name", "length", "landed_at"
    )


def raw_bytes_scan(files: DataFrame) -> DataFrame:
    """Every landed file's bytes, keyed by its path."""
    return files.select("file_id", file_path().alias("path"), "length", "content")


def path_scan(files: DataFrame) -> DataFrame:
    """CSV files (any case) lying directly in a site landing folder, not in sub-folders."""
    return files.where(is_site_folder() & is_csv_name("file_name")).select("file_id", "folder", "file_name")


def empty_file_check(files: DataFrame) -> DataFrame:
    """Files without a single byte: a load reports them as errors."""
    return files.where(F.col("length") == 0).select(
        "file_id", "folder", "file_name", F.lit("error").alias("status")
    )


def duplicate_base_names(files: DataFrame) -> DataFrame:
    """File names held by several landed files, and whether their contents differ.

    Names are found on metadata alone; only files sharing a name are then read, and
    their contents compared by SHA-256 digest rather than shuffled whole.
    """
    meta = files.select("file_id", "folder", "file_name")
    dup_names = meta.groupBy("file_name").agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    dups = semi_join_bounded(
        files.select("file_id", "folder", "file_name", "content"), dup_names, "file_name", MAX_BROADCAST_NAMES
    )
    return (
        dups.withColumn("_digest", F.sha2(F.col("content"), 256))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("_digest").alias("distinct_contents"),
            F.array_sort(F.collect_list("file_id")).alias("file_ids"),
            F.array_sort(F.collect_set("folder")).alias("folders"),
        )
    )


def late_files(files: DataFrame, min_days: int = 2) -> DataFrame:
    """Files that landed ``min_days`` or more days after the date in their name (UTC)."""
    dated = files.select(
        "file_id",
        "file_name",
        name_date().alias("file_date"),
        "landed_at",
    ).where(F.col("file_date").isNotNull())
    late = dated.withColumn("days_late", F.datediff(utc_date("landed_at"), F.col("file_date")).cast("int"))
    return late.where(F.col("days_late") >= min_days)


def missing_daily_files(files: DataFrame) -> DataFrame:
    """Per site folder, the days between its first and last dated CSV file with no file.

    Each folder's day range is expanded with ``sequence``; it is bounded by the calendar
    span of that folder's files, not by their number or size.
    """
    dated = (
        files.where(is_site_folder() & is_csv_name("file_name"))
        .select("folder", name_date().alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    spans = dated.groupBy("folder").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    every_day = spans.select("folder", F.explode(F.sequence("lo", "hi")).alias("day"))
    return every_day.join(dated, ["folder", "day"], "left_anti").select(
        "folder", F.col("day").alias("missing_date")
    )


def skip_imported_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """CSV files (any case) whose base name is not yet in the ledger; folder ignored."""
    names = ledger.select("file_name").distinct()
    return (
        files.where(is_csv_name("file_name"))
        .select("file_id", "folder", "file_name")
        .join(names, "file_name", "left_anti")
        .select("file_id", "folder", "file_name")
    )
