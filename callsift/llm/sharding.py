"""Uniform shuffle of a table into shards of exact sizes.

Rows lie in logical partitions. A random communication matrix says how many rows each
partition sends to each output cell; its rows sum to the partitions' sizes and its
columns to the cells' sizes, and it is drawn from the distribution that a uniform
permutation of all rows would give (multivariate hypergeometric). Each partition then
permutes its rows and cuts them by its matrix row, the rows are exchanged, and each cell
permutes what it received. Every permutation of the table is equally likely, and shard
sizes differ by one row at most. A shard is made of several cells when it is large, so
that no task sorts more than about ``cell_rows`` rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.tables import literal_rows, read_table, text_of

_NUMPY_LIMIT = 1_000_000_000


def draw_without_replacement(rng: np.random.Generator, left: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` rows drawn from cells with ``left`` free places go to each cell."""
    if left.sum() < _NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(left, n, method="marginals")
    out, total = np.zeros_like(left), int(left.sum())
    for i, free in enumerate(map(int, left)):  # beyond numpy's range the normal limit is exact to a fraction of a row
        share = free / total if total else 0.0
        spread = math.sqrt(max(0.0, n * share * (1 - share) * (total - n) / max(1, total - 1)))
        out[i] = min(free, n, max(n - (total - free), round(rng.normal(n * share, spread))))
        n, total = n - int(out[i]), total - free
    return out


def communication_matrix(partition_rows: list[int], cell_rows: list[int], seed: int) -> np.ndarray:
    """Random counts with the given row and column sums, one row for each partition."""
    rng, left = np.random.default_rng(seed), np.array(cell_rows, dtype=np.int64)
    out = np.zeros((len(partition_rows), len(cell_rows)), dtype=np.int64)
    for i, n in enumerate(partition_rows):
        out[i] = draw_without_replacement(rng, left, n)
        left -= out[i]
    return out


def uniform_shards(rows: DataFrame, n_shards: int, key: list[str], seed: int = 1, cell_rows: int = 16_000_000) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` names columns that tell rows apart; they seed each row's random numbers, so
    reruns agree. Rows with equal keys are interchangeable. Null keys are allowed, an
    empty table gives an empty result, and columns of the input that are named ``shard``
    or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    n_rows = rows.count()
    parts = max(n_shards, math.ceil(n_rows / cell_rows))
    deal = lambda k: F.xxhash64(F.lit(seed + k), *[F.col(c) for c in key])
    dealt = rows.withColumn("_part", F.pmod(deal(0), F.lit(parts)).cast("int"))
    counts = {r["_part"]: r["count"] for r in dealt.groupBy("_part").count().collect()}

    per_shard = [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]
    cells = []  # (shard, first slot, rows)
    for shard, size in enumerate(per_shard):
        pieces = max(1, math.ceil(size / cell_rows))
        bounds = [size * i // pieces for i in range(pieces + 1)]
        cells += [(shard, a, b - a) for a, b in zip(bounds, bounds[1:])]
    order = sorted(counts)
    sent = communication_matrix([counts[p] for p in order], [c[2] for c in cells], seed)
    until = literal_rows(spark, [{"_part": p, "_until": row.tolist()} for p, row in zip(order, np.cumsum(sent, axis=1))], "_part int, _until array<bigint>")
    starts = literal_rows(spark, [{"_cell": i, "shard": s, "_first": a} for i, (s, a, _) in enumerate(cells)], "_cell int, shard int, _first bigint")

    local = Window.partitionBy("_part").orderBy(deal(1), *key)
    again = Window.partitionBy("_cell").orderBy(deal(2), *key)
    # Both literal tables have one row for each partition or cell: some thousands at the most.
    return (
        dealt.withColumn("_rank", F.row_number().over(local))
        .join(F.broadcast(until), "_part")
        .withColumn("_cell", F.size(F.filter("_until", lambda x: x < F.col("_rank"))))
        .drop("_until", "_rank", "_part")
        .withColumn("_place", F.row_number().over(again))
        .join(F.broadcast(starts), "_cell")
        .withColumn("slot", F.col("_first") + F.col("_place") - 1)
        .drop("_cell", "_place", "_first")
    )


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Deal all documents into 24 shards whose row counts differ by one at most.

    Only each text's size and checksum travel with the document's id.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text_of()) + 8).cast("long").alias("size"), F.crc32(text_of().cast("binary")).alias("text_crc32")
    )
    return uniform_shards(docs, n_shards, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
