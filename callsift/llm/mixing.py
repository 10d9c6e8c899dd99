"""Mixing sources of documents to target weights, measured in words.

Every source's documents are dealt into blocks by a random key. A source whose target is
``r`` times its size gives ``floor(r)`` copies of all its blocks and one more copy of as
many blocks as the rest of the target needs; inside the last of these only some documents
are taken, whole, so that the source meets its target to within a short document. The
drawn blocks are then split among output shards by a tree: each node hands its left half
an exact number of blocks whose sources are drawn from the multivariate hypergeometric
distribution, and so on down to single shards, which take disjoint runs of each source's
permuted blocks. Documents are shuffled inside their shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.sharding import draw_without_replacement
from callsift.llm.tables import WORD, literal_rows, read_table, stored, text_of

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
MAX_BLOCKS = 100_000
_ALL = (1 << 63) - 1
_PLAN = "_source string, _block bigint, source_size bigint, target double, _copies int, _until bigint, _also array<bigint>, shards array<int>"


@dataclass
class Source:
    size: int
    target: float = 0.0


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MAX_COPIES) -> dict[str | None, float]:
    """Words wanted of each source: all words shared by weight, none above ``most`` times its size.

    Sources take the weights in turn, by code point, null last. What a source cannot take
    is shared among the others by weight until nothing is above its bound.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, open_, left = {}, list(names), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            out |= {s: unit * weight[s] for s in open_}
            break
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return out


def splitting_tree(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks that each shard takes of each source: a (shards, sources) matrix whose columns sum to the quotas."""
    if n_shards == 1:
        return quotas[None, :]
    half = n_shards // 2
    left = draw_without_replacement(rng, quotas, int(quotas.sum()) * half // n_shards)
    return np.vstack((splitting_tree(left, half, rng), splitting_tree(quotas - left, n_shards - half, rng)))


def _fill(words: int, keys: np.ndarray, sizes: np.ndarray) -> tuple[int, list[int]]:
    """Take documents by key while they fit, then whichever later ones still fit."""
    order = np.argsort(keys, kind="stable")
    keys, sizes = keys[order], sizes[order]
    n = int(np.searchsorted(np.cumsum(sizes), words, side="right"))
    left, also = words - int(sizes[:n].sum()), []
    for i in n + np.flatnonzero(sizes[n:] <= left):
        if sizes[i] <= left:
            also.append(int(keys[i]))
            left -= int(sizes[i])
    return (int(keys[n - 1]) if n else -_ALL - 1), also


def plan_mix(docs: DataFrame, n_shards: int, seed: int, weights: tuple[float, ...], block_words: int) -> tuple[DataFrame, dict[str, int]]:
    """The plan for every block (a small table), and each source's number of blocks. ``docs`` has _source, _key and size."""
    spark = docs.sparkSession
    sizes = stored(docs.groupBy("_source", "_key").agg(F.sum("size").alias("size")), "mix-sizes")
    totals = {r["_source"]: int(r["size"]) for r in sizes.groupBy("_source").agg(F.sum("size").alias("size")).collect()}
    plain = lambda s: s[1:] if s else None
    wanted = {s: t for s, t in zip(totals, map(targets({plain(s): n for s, n in totals.items()}, weights).get, map(plain, totals)))}
    block_words = max(block_words, math.ceil(sum(totals.values()) / MAX_BLOCKS))
    blocks_of = {s: max(1, math.ceil(n / block_words)) for s, n in totals.items()}

    of = literal_rows(spark, [{"_source": s, "_blocks": n} for s, n in blocks_of.items()], "_source string, _blocks bigint")
    blocked = sizes.join(F.broadcast(of), "_source").withColumn("_block", F.pmod("_key", "_blocks"))
    words = {s: np.zeros(n, dtype=np.int64) for s, n in blocks_of.items()}
    for r in blocked.groupBy("_source", "_block").agg(F.sum("size").alias("size")).collect():  # MAX_BLOCKS and one for each source at the most
        words[r["_source"]][r["_block"]] = r["size"]

    drawn, cut = [], []  # (source, block, copy); (source, block, words still wanted)
    copies: dict[tuple[str, int], int] = {}
    for s, target in wanted.items():
        whole = min(MAX_COPIES, int(target // totals[s])) if totals[s] else 0
        rest = round(target) - whole * totals[s]
        until = np.cumsum(words[s])
        full = int(np.searchsorted(until, rest, side="right")) if rest > 0 else 0
        for b in range(blocks_of[s]):
            copies[s, b] = whole + (b < full)
        if full < blocks_of[s] and rest > 0 and (more := rest - int(until[full - 1] if full else 0)) > 0:
            cut.append({"_source": s, "_block": full, "_words": more})
        drawn += [(s, b, k) for b in range(blocks_of[s]) for k in range(copies[s, b] + bool(cut and (cut[-1]["_source"], cut[-1]["_block"]) == (s, b)))]

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        until, also = _fill(int(rows["_words"].iloc[0]), rows["_key"].to_numpy(), rows["size"].to_numpy())
        return pd.DataFrame({"_source": rows["_source"].iloc[:1], "_until": [until], "_also": [also]})

    chosen = {}
    if cut:  # one block of each source, of about block_words words
        last = blocked.where("size > 0").join(F.broadcast(literal_rows(spark, cut, "_source string, _block bigint, _words bigint")), ["_source", "_block"])
        chosen = {r["_source"]: r for r in last.groupBy("_source").applyInPandas(choose, "_source string, _until bigint, _also array<bigint>").collect()}

    rng, names = np.random.default_rng(seed), list(totals)
    by_source = {s: [d for d in drawn if d[0] == s] for s in names} if len(names) < 50 else {}
    if not by_source:
        by_source = {s: [] for s in names}
        for d in drawn:
            by_source[d[0]].append(d)
    split = splitting_tree(np.array([len(by_source[s]) for s in names], dtype=np.int64), n_shards, rng) if names else np.zeros((n_shards, 0), dtype=np.int64)
    shards: dict[tuple[str, int], list[int]] = {}
    for i, s in enumerate(names):
        owner = np.repeat(np.arange(n_shards), split[:, i])
        for (_, b, _), at in zip(by_source[s], owner[rng.permutation(len(owner))]):
            shards.setdefault((s, b), []).append(int(at))
    cuts = {(c["_source"], c["_block"]) for c in cut}
    rows = [
        {"_source": s, "_block": b, "source_size": totals[s], "target": wanted[s], "_copies": n, "shards": shards.get((s, b), [])}
        | ({"_until": chosen[s]["_until"], "_also": list(chosen[s]["_also"])} if (s, b) in cuts and s in chosen else {"_until": -_ALL - 1, "_also": []})
        for (s, b), n in copies.items()
    ]
    return literal_rows(spark, rows, _PLAN), blocks_of


def mix_sources(docs: DataFrame, n_shards: int = 16, seed: int = 7, weights: tuple[float, ...] = WEIGHTS, block_words: int = 1_000_000) -> DataFrame:
    """Add to every document how often the mix takes it, and where each copy goes.

    Adds ``size`` (words), ``source_size`` and ``target`` (words, of its source), and
    ``shards``: the output shard of each copy, empty for a document that is left out.
    Input columns of these names are replaced. A null text has no words, a null source is
    a source of its own, and documents without words are copied like the rest of their
    block. Equal rows (same id, source and size) are taken together. The same seed gives
    the same mix.
    """
    keyed = docs.withColumns({
        "size": F.regexp_count(text_of(), F.lit(WORD)).cast("long"),
        "_source": F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")),
    }).withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "size"))
    plan, blocks_of = plan_mix(keyed.select("_source", "_key", "size"), n_shards, seed, weights, block_words)
    of = literal_rows(docs.sparkSession, [{"_source": s, "_blocks": n} for s, n in blocks_of.items()], "_source string, _blocks bigint")
    extra = (F.col("_key") <= F.col("_until")) | F.array_contains("_also", F.col("_key"))
    # Both tables are bounded: one row for each source, and MAX_BLOCKS blocks and one for each source.
    return (
        keyed.drop("source_size", "target", "shards")
        .join(F.broadcast(of), "_source").withColumn("_block", F.pmod("_key", "_blocks"))
        .join(F.broadcast(plan), ["_source", "_block"])
        .withColumn("shards", F.when(F.size("shards") > F.col("_copies"), F.when(extra, F.col("shards")).otherwise(F.slice("shards", F.lit(1), F.col("_copies")))).otherwise(F.col("shards")))
        .drop("_source", "_block", "_blocks", "_key", "_copies", "_until", "_also")
    )


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: one row for each copy, with the documents' own columns, shuffled inside each output shard."""
    columns = docs.columns
    copies = mix_sources(docs, seed=seed, **options).select(*columns, F.posexplode("shards").alias("_copy", "_shard"))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "_copy")
    return copies.repartition("_shard", F.pmod(order, F.lit(8))).sortWithinPartitions("_shard", order).select(*columns)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents at weights 5, 2, 1 by source; per document, the words that the mix takes of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")
