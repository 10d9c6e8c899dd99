"""The best documents for each query text, ranked by the words they share.

Documents are reduced to the query words they hold (``postings``). Each task then goes
through its documents block by block: bitmaps of the documents that hold each word give
every document's mask of matched query words, and documents with equal masks form a group.
A mask bounds the score of its group from above, so groups are scored exactly in descending
order of that bound, until no other group can reach the best documents found so far. Only
the best few of each task are merged.

Words stand as 64-bit hashes; another word has the hash of a query word with a chance of
about 2^-64 for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.tables import read_table, stored, utf8
from callsift.llm.wordhash import ALL_BYTES, segment_hashes, text_bytes

#: Query texts are searched in blocks of about this many characters, which every task holds.
BLOCK_CHARS = 1 << 20
#: Cells (query words x documents) of a block's bitmaps.
CELLS = 1 << 25
SCALE = 1_000_000_000

# A word is a run of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_HASH = ALL_BYTES.copy()
_HASH[[b for b in range(128) if not chr(b).isalnum()]] = 0
_HASH[65:91] = _HASH[97:123]
_INSIDE = _HASH != 0


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column; row ``i`` owns ``hashes[at[i]:at[i + 1]]``."""
    data, offsets = text_bytes(column)
    inside = _INSIDE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    return segment_hashes(data, starts, _HASH), np.searchsorted(starts, offsets)


@dataclass
class Query:
    """One query text: its id and, for each distinct word, the place in the vocabulary and the repeats."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def queries_of(items: list) -> tuple[np.ndarray, list[Query]]:
    """The sorted vocabulary (hashes) of all query texts, and each text's words in it."""
    hashes, at = term_hashes(pa.array([text for _, text in items], pa.string()))
    vocabulary, place = np.unique(hashes, return_inverse=True)
    return vocabulary, [Query(i, *np.unique(place[a:b], return_counts=True)) for (i, _), a, b in zip(items, at, at[1:])]


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, its number of words ``n``, and the vocabulary words it holds (``terms``) with their ``counts``; wordless texts are left out."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                hashes, at = term_hashes(batch.column(1))
                place = np.minimum(np.searchsorted(vocabulary, hashes), max(size - 1, 0))
                known = np.flatnonzero(vocabulary[place] == hashes) if size else np.zeros(0, np.int64)
                row = np.searchsorted(at, known, side="right") - 1
                cells, counts = np.unique(row * max(size, 1) + place[known], return_counts=True)
                ends = np.searchsorted(cells, np.arange(len(batch) + 1) * max(size, 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in ((cells % max(size, 1)).astype(np.int32), counts.astype(np.int64))]
                out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at).astype(np.int64)), *lists], ["doc_id", "n", "terms", "counts"])
                yield out.filter(pa.array(np.diff(at) > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8()).mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


class Best:
    """The best documents so far of one query: score, whether the id is null, and id."""

    def __init__(self, top: int):
        self.top, self.rows = top, np.zeros((3, 0), np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach to matter."""
        return int(self.rows[0, -1]) if self.rows.shape[1] == self.top else 1

    def add(self, rows: np.ndarray) -> None:
        rows = np.concatenate((self.rows, rows[:, rows[0] > 0]), axis=1)
        self.rows = rows[:, np.lexsort((rows[2], rows[1], -rows[0]))[: self.top]]


def search_block(block: pa.RecordBatch, queries: list[Query], weights: np.ndarray, n_docs: int, all_terms: int, best: list[Best]) -> None:
    """Bring the best documents of all queries up to date with a block of ``postings``."""
    size, rows = len(weights), len(block)
    terms, counts = block.column(2), block.column(3)
    term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
    row = np.repeat(np.arange(rows), terms.value_lengths().to_numpy(zero_copy_only=False))
    cells = row * size + term  # sorted, as each document's words are
    holds = np.zeros((size, rows), bool)
    holds[term, row] = True
    length = 25 + 75 * block.column(1).to_numpy() * n_docs // all_terms
    most = np.zeros(size, np.int64)
    np.maximum.at(most, term, count)
    highest = weights * (SCALE * most // (1000 * most + 8 * length.min()))
    ids = block.column(0)
    key = np.stack((ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64), ids.fill_null(0).to_numpy()))

    for query, found in zip(queries, best):
        if not len(query.terms):
            continue
        packed = np.packbits(holds[query.terms], axis=0, bitorder="little")
        packed = np.concatenate((packed, np.zeros((-len(packed) % 8, rows), np.uint8)))
        words = np.ascontiguousarray(packed.T).view(np.uint64)
        masks, group = np.unique(words[:, 0] if words.shape[1] == 1 else words, axis=0, return_inverse=True)
        bits = np.unpackbits(masks.reshape(len(masks), -1).view(np.uint8), axis=1, count=len(query.terms), bitorder="little")
        bound = bits @ (highest[query.terms] * query.repeats)
        members = np.argsort(-bound[group], kind="stable")
        limits = bound[group][members]
        done = 0
        while done < rows and limits[done] >= found.least:
            # A few groups at a time, each of them whole or not at all below the limit.
            some = members[done : done + 4 * found.top]
            some = some[limits[done : done + len(some)] >= found.least]
            want = some[:, None] * size + query.terms
            at = np.minimum(np.searchsorted(cells, want), len(cells) - 1)
            tf = np.where(cells[at] == want, count[at], 0)
            score = (weights[query.terms] * query.repeats * (SCALE * tf // (1000 * tf + 8 * length[some, None]))).sum(axis=1)
            found.add(np.concatenate((score[None], key[:, some])))
            done += 4 * found.top


def _search(docs: DataFrame, items: list, top: int) -> DataFrame:
    vocabulary, queries = queries_of(items)
    held = stored(postings(docs, vocabulary), "postings")
    n_docs, all_terms = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    # One row for each word of this block of query texts.
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
        frequency[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        step = max(CELLS // max(len(weights), 1), 64)
        for batch in batches:
            for first in range(0, len(batch), step):
                search_block(batch.slice(first, step), queries, weights, n_docs, all_terms, best)
        for number, (query, found) in enumerate(zip(queries, best)):
            score, unnamed, ids = found.rows
            columns = [pa.array([number] * len(ids), pa.int64()), pa.array([query.item_id] * len(ids), pa.int64()), pa.array(ids, mask=unnamed == 1), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["number", "item_id", "doc_id", "score"])

    found = held.mapInArrow(run, "number bigint, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each text of ``items``.

    The score adds, for each word of the query text and each of its repeats, the word's
    rarity times its saturated frequency in the document, which counts less in long ones.
    Only documents with a score above 0 are ranked, equal scores by ascending id, a null id
    last; repeated documents rank side by side. A repeated row of ``items`` counts once. Null texts
    hold no words, and a query text without words gives no rows. Texts of any length are
    read whole. Other columns are not looked at.
    """
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    chars = wanted.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    # Each block is small enough for the driver and every task.
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search(docs, [tuple(r) for r in wanted.where(block == b).collect()], top) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
