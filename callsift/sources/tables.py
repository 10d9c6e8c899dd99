"""Readers for the tables this library works on, stored as Parquet under a data folder.

A data folder holds one Parquet data set per table, named ``<table>.parquet``:
``drop_files`` (landed files with their bytes), ``call_lines`` (staged raw records),
``call_facts`` (the typed fact table), ``import_ledger`` and ``export_requests``.
Timestamps are read as stored; the session time zone should be UTC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callsift.schema import FACT_COLUMNS

TABLES = ("drop_files", "call_lines", "call_facts", "import_ledger", "export_requests")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_files")


def call_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_lines")


def call_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table in its column order (timestamps without zone)."""
    df = read_table(spark, data_dir, "call_facts")
    return df.select(*FACT_COLUMNS)


def import_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "import_ledger")


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_requests")
