"""Import-ledger operations: which files are loaded, and the view that trusts it.

The ledger holds one row per loaded file name. A file's rows become visible in the
reporting view only once its name is in the ledger, so a load interrupted between
writing rows and recording the file stays invisible until it is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions import typing as ty
from callsift.schema import CLEAN_CALL_COLUMNS


def reporting_view(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fact rows of recorded files, in fact column order, without ``source_file``.

    A left semi join: the ledger has one row per file, so Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles both sides otherwise.
    """
    names = ledger.select(F.col("file_name").alias("source_file"))
    return facts.join(names, "source_file", "left_semi").select(*CLEAN_CALL_COLUMNS)


def ledger_reconciliation(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Names present in exactly one of the fact table and the ledger."""
    fact_files = facts.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    names = ledger.select("file_name").distinct().withColumn("_in_ledger", F.lit(True))
    both = fact_files.join(names, "file_name", "full_outer")
    in_facts = F.col("fact_rows").isNotNull()
    in_ledger = F.col("_in_ledger").isNotNull()
    return both.where(in_facts != in_ledger).select(
        "file_name",
        in_facts.alias("in_facts"),
        in_ledger.alias("in_ledger"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def restated_weeks(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Weeks whose exports must be sent again, as files with some of their calls were imported late.

    Columns: ``iso_year``, ``semaine``, ``calls``, ``late_calls``, ``late_files`` and
    ``last_import`` (of the late files). A week is complete on the Monday after it, when
    Sunday's file is loaded; a file recorded on the Tuesday (UTC) or later is late for it.
    Rows equal in every column count once; files missing from the ledger don't count.

    Calls are added up for each file and week before they meet the ledger.
    """
    day = F.col("date_appel")
    monday = F.date_sub(day, F.weekday(day))
    per_file = facts.where(day.isNotNull()).distinct().groupBy(F.col("source_file").alias("file_name"), monday.alias("monday"))
    counted = per_file.agg(F.count(F.lit(1)).alias("n")).join(ledger.select("file_name", "imported_at"), "file_name")
    tuesday_after = (F.unix_date("monday") + 8).cast("bigint") * 86_400_000_000
    late = F.unix_micros("imported_at") >= tuesday_after
    weeks = counted.groupBy("monday").agg(
        F.sum("n").alias("calls"),
        F.sum(F.when(late, F.col("n"))).alias("late_calls"),
        F.count(F.when(late, 1)).alias("late_files"),
        F.max(F.when(late, F.col("imported_at"))).alias("last_import"),
    )
    week = ty.iso_year("monday").alias("iso_year"), ty.iso_week("monday").alias("semaine")
    return weeks.where("late_files > 0").select(*week, "calls", "late_calls", "late_files", "last_import")


def import_delay(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per recorded file name that landed: first landing, recording time and the delay.

    The first landing is the earliest ``landed_at`` among files of that name; the
    delay is in hours (negative when a name was recorded before any copy landed).
    Landed files are reduced to one row per name before the join.
    """
    first = files.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))
    joined = ledger.select("file_name", "imported_at").join(first, "file_name")
    hours = (F.unix_micros("imported_at") - F.unix_micros("first_landed_at")) / F.lit(3_600_000_000)
    return joined.select("file_name", "first_landed_at", "imported_at", hours.cast("double").alias("delay_hours"))
