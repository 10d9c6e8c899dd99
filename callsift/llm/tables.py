"""Helpers shared by the corpus operators: reading documents, small literal tables, stored intermediates."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.session import new_run_dir

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def text_of(name: str = "text") -> Column:
    """A text column in which null counts as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def utf8(name: str = "text") -> Column:
    """The UTF-8 bytes of a text column, as Arrow-based steps read them; null counts as empty."""
    return text_of(name).cast("binary")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    A lost executor then costs a re-read, not the work before this point, and later
    steps see the same rows however often they run.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small driver-side table as a literal inside the plan (no Python on the executors)."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))
