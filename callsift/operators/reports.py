"""Aggregate reports on the fact table.

Each report is one ``groupBy`` whose partial aggregate runs map-side, so a hot key such
as a switchboard number or a very large file is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions import typing as ty


def _n():
    return F.count(F.lit(1))


def daily_call_volume(facts: DataFrame) -> DataFrame:
    """Calls and total call duration per call date."""
    return (
        facts.where(F.col("date_appel").isNotNull())
        .groupBy("date_appel")
        .agg(_n().alias("calls"), F.sum("duree_appel").cast("bigint").alias("total_duration"))
    )


def weekly_call_volume(facts: DataFrame) -> DataFrame:
    """Calls and mean call duration per ISO year, ISO week and short number."""
    return (
        facts.where(F.col("date_appel").isNotNull())
        .groupBy(
            ty.iso_year("date_appel").alias("iso_year"),
            ty.iso_week("date_appel").alias("semaine"),
            "numero_court",
        )
        .agg(_n().alias("calls"), F.avg("duree_appel").alias("avg_duration"))
    )


def agent_weekly_workload(facts: DataFrame) -> DataFrame:
    """Calls, talk time and wrap-up time per agent and ISO week (names compared exactly)."""
    return (
        facts.where(F.col("nom_agent").isNotNull() & F.col("date_appel").isNotNull())
        .groupBy(
            "nom_agent",
            ty.iso_year("date_appel").alias("iso_year"),
            ty.iso_week("date_appel").alias("semaine"),
        )
        .agg(
            _n().alias("calls"),
            F.coalesce(F.sum("duree_appel"), F.lit(0)).cast("bigint").alias("talk_seconds"),
            F.coalesce(F.sum("duree_post_travail_agent"), F.lit(0)).cast("bigint").alias("wrap_seconds"),
        )
    )


def hangup_rate_by_short_number(facts: DataFrame) -> DataFrame:
    """Share of coded calls with hang-up code 1, per short number (NULL is a group)."""
    agg = facts.groupBy("numero_court").agg(
        _n().alias("calls"),
        F.count("raccrochage").alias("coded"),
        F.count(F.when(F.col("raccrochage") == 1, 1)).alias("hangups"),
    )
    rate = F.when(F.col("coded") > 0, F.col("hangups") / F.col("coded"))
    return agg.withColumn("hangup_rate", rate.cast("double"))


def calls_by_hour(facts: DataFrame) -> DataFrame:
    """Calls per hour of the day of the zone-less call timestamp."""
    return (
        facts.where(F.col("datetime_appel").isNotNull())
        .groupBy(F.hour("datetime_appel").cast("int").alias("hour"))
        .agg(_n().alias("calls"))
    )


def repeat_callers(facts: DataFrame, min_calls: int = 3) -> DataFrame:
    """Caller numbers with at least ``min_calls`` calls on the same day."""
    return (
        facts.where(F.col("numero_telephone_clean").isNotNull() & F.col("date_appel").isNotNull())
        .groupBy("numero_telephone_clean", "date_appel")
        .agg(_n().alias("calls"))
        .where(F.col("calls") >= min_calls)
    )


def top_callers(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` caller numbers with the most calls; ties by number in code-point order.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition keeps its
    own top ``k`` and only those rows are merged, so no global sort of all callers
    happens.
    """
    counts = (
        facts.where(F.col("numero_telephone_clean").isNotNull())
        .groupBy("numero_telephone_clean")
        .agg(_n().alias("calls"))
    )
    # Strings compare byte-wise in UTF-8, which is code-point order.
    order = [F.col("calls").desc(), F.col("numero_telephone_clean").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "numero_telephone_clean",
        "calls",
    )


def approx_distinct_callers_per_week(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct caller numbers per ISO year and week."""
    return (
        facts.where(F.col("date_appel").isNotNull() & F.col("numero_telephone_clean").isNotNull())
        .groupBy(
            ty.iso_year("date_appel").alias("iso_year"),
            ty.iso_week("date_appel").alias("semaine"),
        )
        .agg(F.approx_count_distinct("numero_telephone_clean", rsd).cast("bigint").alias("callers"))
    )


def approx_duration_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile call duration per short number (NULL is a group).

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy), so
    a hot short number costs memory proportional to ``accuracy``, not to its rows.
    """
    q = F.percentile_approx("duree_appel", [0.5, 0.9, 0.99], accuracy)
    agg = (
        facts.where(F.col("duree_appel").isNotNull())
        .groupBy("numero_court")
        .agg(_n().alias("n"), q.alias("_q"))
    )
    return agg.select(
        "numero_court",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def site_daily_call_volume(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Calls per landing site and call date; the site is the folder's first segment
    under 'landing/' of the landed file each row was loaded from. Of files that landed
    under one name, the first one is the one that was loaded.

    Facts are first reduced to counts per (file, day); only then are they joined to the
    file-to-site map, which has one row per file name, so the join moves
    aggregates, not call rows. Rows whose file was not landed count under a NULL site.
    """
    per_file_day = facts.groupBy("source_file", "date_appel").agg(_n().alias("_n"))
    site = F.nullif(F.regexp_extract("folder", r"^landing/([^/]+)", 1), F.lit(""))
    landed = F.struct(F.isnull("landed_at"), "landed_at", "file_id")
    sites = (
        files.where(site.isNotNull())
        .groupBy(F.col("file_name").alias("source_file"))
        .agg(F.min_by(site, landed).alias("site"))
    )
    joined = per_file_day.join(sites, "source_file", "left")
    return joined.groupBy("site", "date_appel").agg(F.sum("_n").cast("bigint").alias("calls"))


def agent_daily_shift(facts: DataFrame) -> DataFrame:
    """Each agent's first and last call time and number of calls per call date."""
    return (
        facts.where(F.col("nom_agent").isNotNull() & F.col("date_appel").isNotNull())
        .groupBy("nom_agent", "date_appel")
        .agg(
            F.min("datetime_appel").alias("first_call"),
            F.max("datetime_appel").alias("last_call"),
            _n().alias("calls"),
        )
    )


def rows_per_file(facts: DataFrame, file_col: str = "source_file") -> DataFrame:
    return facts.groupBy(file_col).agg(_n().alias("rows"))
