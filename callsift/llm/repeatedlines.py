"""Lines that recur across documents (menus, footers, disclaimers), dropped from all but one of them.

Every line is reduced to a 64-bit hash of its normalised form. The documents of each hash
are counted, hashes of too many documents name the lines to drop, and what is left of each
text is put together by position. Two different lines share a hash with a chance of about
2^-64.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.tables import SPACES, read_table, stored, text_of

#: The most frequent lines are looked up in a broadcast table of at most this many rows.
MOST_FREQUENT = 20_000


def line_hashes(text: Column, min_chars: int) -> Column:
    """A hash of each line's normalised form (ends stripped, A-Z as a-z); null for lines of fewer characters."""

    def hashed(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACES))
        # Where all characters are ASCII, ``lower`` does the same as ``translate``, only faster.
        small = F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
            F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
        )
        return F.when(F.char_length(bare) >= min_chars, F.xxhash64(small))

    return F.transform(F.split(text, "\n"), hashed)


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """``row`` and ``position`` of every line to drop, from ``row``, ``doc_id`` and the ``hashes`` of each document.

    A document counts once for each of its lines, so tasks add up counts before anything is
    shuffled. The most frequent lines are then matched by broadcast: their number is bounded,
    as each holds more than a fixed share of all repeated lines. No other line is frequent
    enough to burden one task.
    """
    held = lines.select("doc_id", F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null")
    counts = held.groupBy("hash").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_docs)
    counts = stored(counts, "line-counts")
    share = (counts.agg(F.sum("n")).first()[0] or 0) // MOST_FREQUENT
    frequent = F.broadcast(counts.where(F.col("n") > share).select("hash", F.lit(True).alias("frequent"), "last"))
    places = lines.select("row", "doc_id", F.posexplode("hashes").alias("position", "hash")).where("hash is not null")
    matched = places.join(frequent, "hash", "left")
    others = matched.where("frequent is null").drop("last", "frequent").join(counts.where(F.col("n") <= share), "hash")
    columns = ("row", "position", "doc_id", "last")
    found = matched.where("frequent").select(*columns).unionByName(others.select(*columns))
    return found.where("not (doc_id <=> last)").select("row", "position")


def without_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` (before) and ``n_dropped`` of every document.

    A line of at least ``min_chars`` characters that at least ``min_docs`` documents hold
    stays only in the document with the largest id among them, there in all its places.
    Every row counts as a document, repeated rows too; rows that share the largest id all
    keep the line, and null ids are the smallest. A null or empty text is one empty line.
    Texts of any length are handled whole. Other columns are not looked at.
    """
    rows = docs.select("doc_id", text_of().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    lines = stored(rows.select("row", "doc_id", line_hashes(F.col("text"), min_chars).alias("hashes")), "line-hashes")
    drops = repeated_lines(lines, min_docs).groupBy("row").agg(F.array_sort(F.collect_set("position")).alias("drops"))
    # The places grow with the corpus, so they are never broadcast; texts are moved but not sorted.
    joined = rows.join(stored(drops, "line-drops").hint("shuffle_hash"), "row", "left")
    split = joined.select("doc_id", F.split("text", "\n").alias("lines"), F.coalesce("drops", F.array().cast("array<int>")).alias("drops"))
    # What stays are the stretches between dropped lines, each cut out once.
    edges = split.withColumn("edges", F.concat(F.array(F.lit(-1)), "drops", F.array(F.size("lines"))))
    stretch = lambda i: F.slice("lines", F.get("edges", i) + 2, F.get("edges", i + 1) - F.get("edges", i) - 1)
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("drops")), stretch))
    return edges.select(
        "doc_id",
        F.when(F.size("drops") == 0, F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("drops").cast("long").alias("n_dropped"),
    )


def repeated_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from all documents; the texts are given by their SHA-256 digests."""
    kept = without_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
