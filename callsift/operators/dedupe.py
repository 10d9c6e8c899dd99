"""De-duplication of staged records and of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEY = ("source_file", "line_no")


def first_staged_copies(lines: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Keep, per staged record, the copy staged first (earliest landed_at, then line_id).

    ``row_number() == 1`` lets Spark insert a per-partition top-1 before the shuffle,
    so re-staged copies are mostly dropped map-side. A record has only a few copies, so
    no key is hot here even when one file is.
    """
    order = Window.partitionBy(*key).orderBy(F.col("landed_at").asc(), F.col("line_id").asc())
    return (
        lines.withColumn("_copy", F.row_number().over(order))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows, NULL equal to NULL (hash aggregate, combined map-side)."""
    return df.distinct()


def duplicate_rows_per_file(facts: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file: rows, distinct rows and the exact repeats between them.

    Two aggregations: identical rows collapse first (map-side combined), so a file that
    holds a large share of the table reaches the per-file step already pre-aggregated.
    """
    per_row = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_row.groupBy(file_col).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_file.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
