"""Plan shape: filters reach the Parquet scan, cleaning stays free of Python and
shuffles, and loads read file bytes only for files they try."""

from __future__ import annotations

import glob
import os

from callsift.operators.cleaning import clean_calls
from callsift.plans import facts, landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_is_pushed_to_the_scan(spark, sf001):
    p = plan(facts.filter_date_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_appel), GreaterThanOrEqual(date_appel" in p


def test_text_week_filter_pushes_its_week_list(spark, sf001):
    p = plan(facts.filter_week_range_text(spark, sf001, "1", "3"))
    assert "In(semaine" in p


def test_week_in_year_filter_prunes_by_date(spark, sf001):
    p = plan(facts.filter_week_range_in_year(spark, sf001))
    assert ">= 2024-01-01" in p and "<= 2024-12-29" in p
    assert "PushedFilters: [IsNotNull(date_appel), IsNotNull(semaine), GreaterThanOrEqual(date_appel" in p


def test_cleaning_has_no_python_and_no_exchange(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "call_lines.parquet"))
    p = plan(clean_calls(lines))
    assert "Python" not in p and "Exchange" not in p and "ArrowEval" not in p
    assert "WholeStageCodegen" in p or "*(" in p


def test_listing_does_not_read_file_contents(spark, sf001):
    p = plan(landing.landing_listing(spark, sf001))
    assert "content" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_date_filter_prunes_fact_table_partitions(spark, sf001):
    from callsift.operators import filters
    from callsift.session import new_run_dir
    from callsift.sinks import facts as fs
    from callsift.sources import tables

    table = f"{new_run_dir(spark, 'plan-test')}/call_facts"
    fs.write_fact_rows(spark, tables.call_facts(spark, sf001).where("date_appel >= '2025-01-01'"), table)
    p = plan(filters.filter_date_range(fs.read_fact_table(spark, table), "2025-03-01", "2025-03-31"))
    assert "PartitionFilters: [isnotnull(date_appel" in p
