"""Quality rules: fixed limits on length and repetition, then divergence from the document's language.

A document's histogram over character classes and its histogram over common words are
compared with those of all documents in its language by Jensen-Shannon distance (base 2,
0 for equal and 1 for disjoint distributions). Prose stays near its language; tables of
symbols, shouted text, mislabelled or machine-made text do not. Short documents have
noisy histograms, so each distance counts only from a minimum length on.

Everything is DataFrame expressions; documents never leave their row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.tables import SPACES, read_table, stored, text_of

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for on it with as was be by this are from or "
    "de la le et les des en un une que est pour dans qui par "
    "der die und den von zu das mit sich auf ist nicht ein eine dem "
    "el y los se del las por con no su para es al"
).split()
#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules: words, repeated share, and distances with the lengths from which they count."""

    min_words: int = 20
    max_repeated_pct: int = 30
    max_class_distance: float = 0.2
    min_class_words: int = 20
    max_word_distance: float = 0.3
    min_common_words: int = 60


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the rules' counts and the two histograms (``_classes``, ``_common``) to every document."""
    text = F.col("_text")
    trimmed = F.btrim(text, F.lit(SPACES))
    rest = lambda name, pattern: F.regexp_replace(F.col(name), pattern, "")
    less = lambda a, b: (F.length(a) - F.length(b)).cast("long")
    step = lambda a, k: F.transform(F.col(a), lambda x, i: F.xxhash64(x, F.get(F.col(a), i + k)))
    d = docs.withColumn("_text", text_of())
    d = d.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
    d = d.withColumn("n_words", F.size("_words").cast("long"))
    # Each pattern removes one class of characters from what the one before it left.
    d = d.withColumn("_r1", rest("_text", "[a-z]+")).withColumn("_r2", F.translate("_r1", SPACES, "")).withColumn("_r3", rest("_r2", "[A-Z]+"))
    d = d.withColumn("_r4", F.translate("_r3", SYMBOLS, "")).withColumn("_r5", rest("_r4", "[0-9]+")).withColumn("_r6", rest("_r5", "[\\x21-\\x7E]+"))
    stages = ["_text", "_r1", "_r2", "_r3", "_r4", "_r5", "_r6"]
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    d = d.withColumns({
        "word_chars": less("_text", "_r1") + F.length("_r2"),
        "n_symbols": less("_r3", "_r4"),
        "_classes": F.array(*[less(a, b) for a, b in zip(stages, stages[1:])], F.length("_r6").cast("long")),
        "_lines": lines,
        "_known": F.filter("_words", lambda w: w.isin(COMMON_WORDS)),
        "_h1": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop(*stages[1:])
    d = d.withColumn("_h2", step("_h1", 1)).withColumn("_h4", step("_h2", 2))
    d = d.withColumn("_h8", F.when(F.col("n_words") >= WINDOW, F.slice(step("_h4", 4), F.lit(1), F.size("_h4") - (WINDOW - 1))).otherwise(F.array().cast("array<bigint>")))
    d = d.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # The last bin holds all other words.
        "_common": F.concat(
            F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda k: (F.size("_known") - F.size(F.array_remove("_known", k))).cast("long")),
            F.array(F.col("n_words") - F.size("_known")),
        ),
        # Windows by hash, only where some hash repeats; equal ones then lie side by side.
        "_pairs": F.when(F.size(F.array_distinct("_h8")) < F.size("_h8"), F.sort_array(F.transform("_h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    })
    same = lambda x, i: (x["h"] == F.get("_pairs", i - 1)["h"]) | (x["h"] == F.get("_pairs", i + 1)["h"])
    d = d.withColumn("_again", F.sort_array(F.transform(F.filter("_pairs", same), lambda x: x["i"])))
    gaps = F.transform("_again", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_again", i + 1) - p, F.lit(WINDOW))).cast("long"))
    d = d.withColumn("n_repeat_words", F.coalesce(F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")))
    return d.drop("_text", "_words", "_known", "_lines", "_h1", "_h2", "_h4", "_h8", "_pairs", "_again")


def _total(counts: str) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def js_distance(p: str, q: str, p_total: str, q_total: str) -> Column:
    """Jensen-Shannon distance of two columns of histogram counts with their totals; null when either is empty."""
    term = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    parts = F.zip_with(p, q, lambda a, b: term(a / F.col(p_total), b / F.col(q_total)) + term(b / F.col(q_total), a / F.col(p_total)))
    found = (F.col(p_total) > 0) & (F.col(q_total) > 0)
    return F.when(found, F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2)))


def language_references(counted: DataFrame, limits: QualityLimits) -> DataFrame:
    """Summed histograms of each language over its documents of the minimum length: one row for each language."""
    n = {"_classes": 7, "_common": len(COMMON_WORDS) + 1}
    long = counted.where(F.col("n_words") >= limits.min_words)
    sums = [F.sum(F.col(c)[i]).alias(f"{c}{i}") for c, k in n.items() for i in range(k)]
    sums = long.groupBy(F.coalesce("lang", F.lit("")).alias("_lang")).agg(*sums)
    return sums.select("_lang", *[F.array(*[F.col(f"{c}{i}") for i in range(k)]).alias(f"{c}_ref") for c, k in n.items()])


def judged(counted: DataFrame, references: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Add ``base_failed``, the two distances and ``kept`` to counted documents."""
    far = lambda c, most, guard: F.coalesce(guard & (F.col(c) > most), F.lit(False))
    return (
        counted.withColumn("_lang", F.coalesce("lang", F.lit("")))
        .join(references, "_lang", "left")
        .withColumns({f"{c}_n": _total(c) for c in ("_classes", "_common", "_classes_ref", "_common_ref")})
        .withColumns({
            "base_failed": (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeated_pct * F.col("n_words")),
            "class_distance": js_distance("_classes", "_classes_ref", "_classes_n", "_classes_ref_n"),
            "word_distance": js_distance("_common", "_common_ref", "_common_n", "_common_ref_n"),
        })
        .withColumn("kept", ~F.col("base_failed")
                    & ~far("class_distance", limits.max_class_distance, F.col("n_words") >= limits.min_class_words)
                    & ~far("word_distance", limits.max_word_distance, F.col("n_words") >= limits.min_common_words))
        .drop("_lang", *[f"{c}{k}" for c in ("_classes", "_common", "_classes_ref", "_common_ref") for k in ("", "_n")])
    )


def _verdicts(docs: DataFrame, limits: QualityLimits) -> DataFrame:
    references = stored(language_references(with_counts(docs.select("lang", "text")), limits), "quality-references")
    return judged(with_counts(docs), references, limits)


def _rows_where(df: DataFrame, keep: Column, row: Column) -> DataFrame:
    """The fields of ``row`` where ``keep`` holds, computed before any later filter.

    The optimizer would rewrite a plain filter on a verdict in terms of the text, repeating
    each count wherever a later one mentions it; it doesn't look through an outer explode.
    """
    return df.select(F.explode_outer(F.when(keep, F.array(row))).alias("_row")).where("_row is not null").select("_row.*")


def quality_rules(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Every document with its counts, distances and verdict ``kept``.

    A null text counts as empty and fails; null languages form a language of their own.
    Input columns named like the added ones are replaced; equal rows get equal verdicts.
    """
    verdicts = _verdicts(docs, limits)
    return _rows_where(verdicts, F.lit(True), F.struct(*verdicts.columns))


def good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that the quality rules keep, with their own columns only."""
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), "lang", "text")
    return _rows_where(_verdicts(rows, limits), F.col("kept"), F.col("_doc"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the quality rules, with the counts behind each verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    counted = stored(with_counts(docs).drop("text"), "quality-counts")
    limits = QualityLimits()
    return judged(counted, language_references(counted, limits), limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )
