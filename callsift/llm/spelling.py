"""Spelling variants: words one letter apart, found by an index of variable-length grams.

A gram is what two words share around a window in which they may differ: the letters before
the window and those after it. One edit falls into exactly one window of a word, so it
affects one gram and near words share one of the others' places in the index: the gram
around that window. The gram dictionary is pruned by frequency: a gram of too many words is
replaced by longer ones, each with half of its window, until a list is short or its window
a single letter. Lists are then merged into pairs, and each pair is checked exactly.

Long words thus cost no more grams than short ones, and a stem that a large share of all
words has in common never puts them into one list.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.tables import stored, text_of

#: Grams with more words than this are replaced by longer ones.
LONGEST_LIST = 24
#: Windows that a word starts with.
WINDOWS = 3
LETTER = r"[A-Za-z\x{C0}-\x{FF}]"


def letter_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``min_length`` letters in the texts, A-Z as a-z, once for each place."""
    found = F.explode(F.regexp_extract_all(text_of(), F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0)))
    return docs.select("doc_id", found.alias("word")).withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _gram(rows: DataFrame) -> DataFrame:
    """Adds ``gram``: a hash of the letters outside the window, for words of ``size`` or one more letters."""
    before = F.substring(F.col("word"), F.lit(1), F.col("low"))
    after = F.when(F.col("high") < F.col("size") - 1, F.substring(F.col("word"), F.col("high") - F.col("size") + 1, F.col("size")))
    return rows.withColumn("gram", F.xxhash64("size", "low", "high", before, after))


def gram_index(words: DataFrame, min_length: int) -> DataFrame:
    """``gram``, its ``size`` and window (``low``, ``high``), and the ``word`` and ``n`` of every entry.

    A word is listed among those of its own length and, as the longer partner, of one letter
    less. In each round the grams with long lists are counted and their entries moved on to
    longer grams; entries of one gram are spread over tasks by word.
    """
    length = F.char_length("word")
    sizes = F.when(length > min_length, F.array(length, length - 1)).otherwise(F.array(length))
    rows = words.select("word", "n", F.explode(sizes).alias("size")).withColumn("window", F.explode(F.sequence(F.lit(0), F.lit(WINDOWS - 1))))
    edge = lambda i: F.floor(F.col("size") * i / WINDOWS).cast("int")
    rows = rows.select("word", "n", "size", edge(F.col("window")).alias("low"), (edge(F.col("window") + 1) - 1).alias("high"))
    index = None
    while True:
        rows = stored(_gram(rows), "grams")
        frequent = stored(rows.where("low < high").groupBy("gram").agg(F.count("*").alias("words")).where(F.col("words") > LONGEST_LIST), "frequent-grams")
        if frequent.isEmpty():
            return rows if index is None else index.unionByName(rows)
        salts = 8
        marks = frequent.select("gram", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), F.lit(True).alias("long"))
        marked = stored(rows.withColumn("salt", F.pmod(F.xxhash64("word"), F.lit(salts)).cast("int")).join(marks, ["gram", "salt"], "left").drop("salt"), "grams")
        short = marked.where("long is null").drop("long")
        index = short if index is None else index.unionByName(short)
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.explode(F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high"))))
        rows = marked.where("long").select("word", "n", "size", halves.alias("half")).select("word", "n", "size", "half.low", "half.high")


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all ordered pairs of words that differ by one inserted, deleted or replaced letter."""
    index = gram_index(words, min_length)
    a = index.where(F.char_length("word") == F.col("size")).select("gram", "size", "high", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = index.select("gram", F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.char_length("b") > F.col("size")) | (F.col("a") < F.col("b"))
    pairs = a.join(b, "gram").where(once & (F.levenshtein("a", "b", 1) == 1))
    # A pair may share several grams; it counts where its first difference lies in the window.
    upto = lambda c: F.substring(F.col(c), F.lit(1), F.col("high") + 1)
    pairs = pairs.where((F.col("high") == F.col("size") - 1) | (upto("a") != upto("b")))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(both.alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    Every pass doubles the steps taken. Forms are ever more frequent, so chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that occurs ``min_count`` times.

    ``occurrences`` has one row for each place of a ``word`` (see ``letter_runs``); null and
    shorter words don't count, and other columns are not looked at. A word's form is its most
    frequent near word (of equals the first in code-point order), if that occurs at least
    ``ratio`` times as often; else null. ``root`` is where forms lead in the end, the word
    itself if it has none. Words of any length are compared whole.
    """
    counts = occurrences.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counts.where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")
    near = near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best)
    has_form = -F.col("best.rarity") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.rarity")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
