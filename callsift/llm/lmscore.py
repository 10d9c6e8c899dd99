"""Scores of whole documents under two language models learned from the training documents.

Documents whose id hashes to the held-out fold are scored but not learned from. The base
score is a smoothed unigram model over lower-case words and an end mark; the other one is
the context-mixing byte model. Counts of words and of byte contexts cover the whole training
set: the most frequent words and byte strings are looked up inside the tasks, all others
by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.contextmix import count_grams, frequent_grams, gram_scores, look_up
from callsift.llm.tables import read_table, stored, utf8
from callsift.llm.wordhash import text_bytes, word_hashes

FOLDS, HELD_OUT = 7, 2
END = 0  # stands for the end mark among the words' hashes
FREQUENT = 1 << 18


def held_out() -> Column:
    """Whether a document belongs to the fold that isn't learned from; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` over all documents, with one end mark for each document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = np.unique(word_hashes(batch.column(0))[0].astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(word, END)), pa.array(np.append(n, len(batch)))], ["word", "n"])

    return docs.select(utf8()).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.

    Scores are log10 probabilities of the whole text. A null text counts as empty: one end
    mark, score 0 and no bits per byte. Without training documents every word is unknown.
    Rows are returned one for one. Counts and the mixer's weights come from all training documents.
    """
    spark = docs.sparkSession
    train = docs.where(~held_out())
    words = stored(word_counts(train), "lm-words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    order = np.argsort(top["word"].to_numpy())
    table = stored(count_grams(docs, held_out()), "lm-grams")
    grams = stored(gram_scores(table), "lm-gram-scores")
    shared = spark.sparkContext.broadcast((top["word"].to_numpy()[order], top["n"].to_numpy()[order], *frequent_grams(grams)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, n, gram, gram_bits = shared.value
        logs, row = np.append(np.log10(n + 1.0), 0.0), TaskContext.get().partitionId() << 33
        word = np.append(word, np.iinfo(np.int64).max)
        for batch in batches:
            hashes, at = word_hashes(batch.column(2))
            hashes = hashes.astype(np.int64)
            place = np.searchsorted(word[:-1], hashes)
            known = word[place] == hashes
            sums = np.concatenate(([0.0], np.cumsum(np.where(known, logs[place], 0.0))))
            hits = np.concatenate(([0], np.cumsum(known)))
            rare = pa.ListArray.from_arrays(pa.array((at - hits[at]).astype(np.int32)), pa.array(hashes[~known]))
            bits, others, ends = look_up(gram, gram_bits, *text_bytes(batch.column(2)))
            rare_grams = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(others))
            size = np.diff(text_bytes(batch.column(2))[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(batch))), batch.column(0), batch.column(1), pa.array(np.diff(at) + 1), pa.array(np.diff(hits[at])), pa.array(np.diff(sums[at])), pa.array(bits * math.log10(2)), pa.array(size), rare, rare_grams],
                ["row", "doc_id", "held_out", "n_tokens", "hits", "logs", "score", "n_bytes", "rare", "rare_grams"],
            )
            row += len(batch)

    schema = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, hits bigint, logs double, score double, n_bytes bigint, rare array<bigint>, rare_grams array<bigint>"
    scored = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), utf8()).mapInArrow(score, schema), "lm-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(F.count("*").alias("_hits"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    bits = scored.select("row", F.explode("rare_grams").alias("gram")).join(grams, "gram").groupBy("row").agg(F.sum("bits").alias("_bits"))
    ends = words.where(F.col("word") == END).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n")).first()["n"]
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    score = F.col("score") + none("_bits") * math.log10(2)
    return scored.drop("rare", "rare_grams").join(rare, "row", "left").join(bits, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("hits") + none("_hits") + int(ends > 0)).alias("n_known"),
        F.lit(int(total["n"])).cast("long").alias("train_tokens"),
        (F.col("logs") + none("_logs") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(total["n"] + total["v"] + 1)).alias("base_score"),
        score.alias("score"),
        F.when(F.col("n_bytes") > 0, -score / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by models learned from those outside the held-out fold."""
    return score_documents(read_table(spark, data_dir, "documents"))
