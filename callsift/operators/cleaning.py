"""Cleaning of raw call records: one narrow projection, valid for batch and streaming.

``clean_calls`` never drops, merges or de-duplicates rows, so it adds no shuffle and its
result does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions import text as tx
from callsift.functions import typing as ty
from callsift.profiles import STANDARD, Profile, get_profile
from callsift.schema import (
    COMMENT_COLUMN,
    INTEGER_COLUMNS,
    RAW_CALL_COLUMNS,
    STAGED_TEXT_COLUMNS,
)


def _present(df: DataFrame, names) -> list[str]:
    cols = set(df.columns)
    return [c for c in names if c in cols]


def null_tokens(df: DataFrame, tokens=tx.STANDARD_NULL_TOKENS, columns=STAGED_TEXT_COLUMNS) -> DataFrame:
    """Turn exact missing-value tokens into NULL in the given text columns."""
    todo = set(_present(df, columns))
    return df.select(*[tx.null_tokens(c, tokens).alias(c) if c in todo else F.col(c) for c in df.columns])


def trim_blank_to_null(df: DataFrame, columns=STAGED_TEXT_COLUMNS) -> DataFrame:
    """Strip Unicode whitespace from both ends of the given text columns; empty becomes NULL."""
    todo = set(_present(df, columns))
    return df.select(*[tx.trim_blank_to_null(c).alias(c) if c in todo else F.col(c) for c in df.columns])


def clean_calls(
    df: DataFrame,
    profile: str | Profile = STANDARD,
    dayfirst: bool = False,
    keep=("line_id", "source_file", "line_no"),
    strict: bool = False,
    keep_comment: bool = False,
) -> DataFrame:
    """Clean and type raw call records.

    Each raw field: exact missing-value tokens of the profile become NULL, Unicode
    whitespace is stripped and an empty result becomes NULL. Then ``date_appel`` is
    parsed, the six integer fields are typed, and ``semaine`` (ISO week),
    ``datetime_appel`` and ``numero_telephone_clean`` are added. The comment column is
    dropped unless ``keep_comment`` (then it is cleaned as text and placed after the raw
    fields); raw fields missing from ``df`` come out as NULL. Columns named in ``keep``
    are copied unchanged in front. With ``strict``, an integer field holding text that
    is not a whole 64-bit number (such as '12.5') fails the job instead of becoming NULL.

    Three chained projections: trimmed text, then typed fields, then derived columns.
    Each step refers to the previous one's output, so the parsed date is computed once
    and every step stays small enough for whole-stage code generation.
    """
    profile = get_profile(profile)
    have = set(df.columns)
    kept = [c for c in keep if c in have and c != COMMENT_COLUMN]

    def raw(name: str):
        if name in have:
            return tx.clean_text(F.col(name), profile.null_tokens)
        return F.lit(None).cast("string")

    text = RAW_CALL_COLUMNS + ((COMMENT_COLUMN,) if keep_comment else ())
    trimmed = df.select(*kept, *[raw(c).alias(c) for c in text])
    def integer(c: str):
        typed = ty.to_int64(c)
        if not strict:
            return typed
        bad = F.col(c).isNotNull() & typed.isNull()
        message = F.concat(F.lit(f"{c} is not a whole 64-bit number: "), F.col(c))
        return F.when(bad, F.raise_error(message).cast("bigint")).otherwise(typed)

    typed = trimmed.select(
        *kept,
        *[
            ty.parse_call_date(c, dayfirst).alias(c)
            if c == "date_appel"
            else integer(c).alias(c)
            if c in INTEGER_COLUMNS
            else F.col(c)
            for c in text
        ],
    )
    return typed.select(
        *kept,
        *text,
        ty.iso_week("date_appel").alias("semaine"),
        ty.call_timestamp("date_appel", "heure_appel").alias("datetime_appel"),
        ty.phone_digits("numero_telephone").alias("numero_telephone_clean"),
    )
