"""Partitioning helpers for CPU-heavy projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over the cores when a scan yields fewer partitions.

    A Parquet row group is the smallest unit a scan can split, so a small table
    written as one row group arrives as one or two partitions and per-row parsing
    would run on one core. A large table already has many partitions, and is returned
    unchanged: the shuffle only happens when it buys parallelism.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


# Row bounds under which a key list is broadcast: file ids (8 bytes each) and file
# names (tens of bytes each) stay within tens of megabytes on every executor.
MAX_BROADCAST_IDS = 2_000_000
MAX_BROADCAST_NAMES = 500_000


def semi_join_bounded(big: DataFrame, keys: DataFrame, on, max_rows: int) -> DataFrame:
    """Rows of ``big`` whose key is in ``keys``, without moving ``big`` when possible.

    ``keys`` is counted first; within ``max_rows`` it is broadcast, so ``big`` (file
    bytes, say) is filtered where it lies. Beyond the bound both sides are shuffled
    on the key, which is correct at any size.
    """
    small = keys.select(*([on] if isinstance(on, str) else on)).distinct()
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, "left_semi")
