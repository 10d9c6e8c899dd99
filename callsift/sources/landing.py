"""Landed-file tables from a landing directory, through Spark's ``binaryFile`` source.

The result has the columns of a landed-file table: ``file_id`` (a 64-bit hash of the
path), ``folder`` (the parent directory), ``file_name`` (the base name),
``landed_at`` (modification time), ``length`` and ``content``. Names are kept as
stored, with spaces, '+', '%' and accents intact. Selecting only metadata
columns does not read the bytes. ``binaryFile`` yields no row for an empty file, so the
file index's own listing, which includes them, supplies those with zero-length content.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_ANY_CASE = "*.[cC][sS][vV]"


def _split_path(path_col):
    return (
        F.regexp_extract(path_col, r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(path_col, r"([^/]*)$", 1).alias("file_name"),
    )


def _raw_path(uri: str) -> str:
    """A listed file URI in the form ``binaryFile`` reports paths: percent-decoded."""
    parts = urlsplit(uri)
    if parts.netloc:
        return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"
    return f"{parts.scheme}:{unquote(parts.path)}"


def read_landing(
    spark: SparkSession,
    uri: str,
    glob: str | None = CSV_ANY_CASE,
    recursive: bool = False,
) -> DataFrame:
    """Files of a landing directory (directly inside it unless ``recursive``).

    ``glob`` filters base names (default: names ending in .csv in any case); pass
    ``None`` to take every file.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    found = reader.load(uri)
    folder, name = _split_path(F.col("path"))
    with_bytes = found.select(
        F.xxhash64("path").alias("file_id"),
        folder,
        name,
        F.col("modificationTime").alias("landed_at"),
        F.col("length"),
        F.col("content"),
        F.col("path"),
    )
    # File names only (the listing Spark's file index already made), never contents.
    known = spark.createDataFrame([(_raw_path(p),) for p in found.inputFiles()], "path string")
    empty = known.join(found.select("path"), "path", "left_anti")
    if empty.isEmpty():
        return with_bytes.drop("path")
    ef, en = _split_path(F.col("path"))
    empties = empty.select(
        F.xxhash64("path").alias("file_id"),
        ef,
        en,
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(0).cast("long").alias("length"),
        F.lit(b"").cast("binary").alias("content"),
        F.col("path"),
    )
    return with_bytes.unionByName(empties).drop("path")
