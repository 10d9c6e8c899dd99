"""The loads that a scheduler runs on a fact table and its ledger: daily files and whole folders.

Each call continues from what the runs before left in the same ``LoadTargets`` and can be
repeated at any time. A call returns the outcome for each landing folder; files that fail or
come late are left to the next folder load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.operators.files import is_csv_name, is_site_folder
from callsift.plans.ingest import LoadTargets, load_files
from callsift.profiles import STANDARD, Profile

DAILY_NAME = "{day}_{site}_appels_entrants.csv"


def _date(day) -> dt.date:
    return dt.date.fromisoformat(str(day))


def expected_daily_names(files: DataFrame, as_of, until=None, name_pattern: str = DAILY_NAME) -> DataFrame:
    """Per day from ``as_of`` to ``until`` and site folder, the name of the file for the day before.

    ``name_pattern`` uses ``{day}`` (YYYY-MM-DD) and ``{site}`` (the folder's segment
    under 'landing/').
    """
    sites = files.select("folder").distinct().where(is_site_folder("folder"))
    days = F.explode(F.sequence(F.lit(_date(as_of)), F.lit(_date(until or as_of))))
    site = F.regexp_extract("folder", r"^landing/([^/]+)$", 1)
    pieces = name_pattern.replace("{site}", "\0{site}\0").replace("{day}", "\0{day}\0").split("\0")
    values = {"{day}": F.date_format(F.date_sub("as_of", 1), "yyyy-MM-dd"), "{site}": site}
    name = F.concat(*[values.get(piece, F.lit(piece)) for piece in pieces])
    return sites.select("folder", days.alias("as_of")).select("as_of", "folder", name.alias("file_name"))


def daily_load(
    spark: SparkSession,
    files: DataFrame,
    targets: LoadTargets,
    as_of,
    until=None,
    profile: str | Profile = STANDARD,
    missing_status: str = "not_found",
    landed_by_day: bool = False,
    **options,
) -> DataFrame:
    """Load each site's file for the day before ``as_of``, or before each day up to ``until``.

    One row for each day and site folder: ``as_of``, ``folder``, ``file_name``, ``status``,
    ``rows`` and ``message``. Of several files with the expected name in that folder the one
    landed first is tried. With ``landed_by_day`` a file counts only if it landed by the end
    of the day (UTC) on which it is looked for. Names contain their day and site, so the
    loads of many days don't depend on one another and run as one job. Other options are
    those of ``load_files``.
    """
    expected = expected_daily_names(files, as_of, until)
    found = files.select("folder", "file_name", "file_id", "landed_at").join(expected, ["folder", "file_name"])
    if landed_by_day:
        day_end = (F.unix_date("as_of") + 1) * F.lit(86_400_000_000)
        found = found.where(F.unix_micros("landed_at") < day_end)
    first = Window.partitionBy("folder", "file_name").orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_id").asc())
    wanted = found.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").select("file_id", F.lit(True).alias("_wanted"))
    report = load_files(
        spark, files.join(wanted, "file_id", "left"), targets, profile=profile, candidates=F.col("_wanted").isNotNull(), **options
    )
    outcome = report.select("folder", F.col("file").alias("file_name"), "status", "rows", "message")
    out = expected.join(outcome, ["folder", "file_name"], "left")
    absent = F.col("status").isNull()
    return out.select(
        "as_of",
        "folder",
        "file_name",
        F.when(absent, F.lit(missing_status)).otherwise(F.col("status")).alias("status"),
        "rows",
        F.when(absent, F.concat(F.lit("no file named "), F.col("file_name"), F.lit(" in "), F.col("folder")))
        .otherwise(F.col("message"))
        .alias("message"),
    )


def folder_load(spark: SparkSession, files: DataFrame, targets: LoadTargets, **options) -> DataFrame:
    """Load every lower-case .csv file of every folder; per-folder outcome counts.

    A folder with no such file is 'empty', any other 'done'. There is no month filter.
    Other options are those of ``load_files``.
    """
    report = load_files(spark, files, targets, candidates=is_csv_name("file_name", case_sensitive=True), **options)
    with_status = lambda status: F.count(F.when(F.col("status") == status, 1)).alias(status)
    per = report.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        *[with_status(s) for s in ("success", "skipped", "error")],
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
    )
    out = files.select("folder").distinct().join(per, "folder", "left")
    return out.select(
        "folder",
        F.when(F.coalesce(F.col("files"), F.lit(0)) == 0, F.lit("empty")).otherwise(F.lit("done")).alias("status"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "success", "skipped", "error", "rows")],
    )
