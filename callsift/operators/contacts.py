"""Reports that follow calls over time: repeat contacts, calls in progress, and who took them.

Rows that are equal in every column come from loads that ran twice and count once.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions import typing as ty

_HOUR = 3_600_000_000


def first_contact_resolution(facts: DataFrame, hours: int = 168) -> DataFrame:
    """Per ISO week and short number, the share of calls after which the caller did not call again within ``hours``.

    Columns: ``iso_year``, ``semaine``, ``numero_court``, ``calls``, ``followed_up`` and
    ``resolution_rate``. A follow-up starts later than the call, on any short number. Calls
    whose time limit ends after the last call of all are undecided and not counted.

    The next call is looked for within a caller's day, then at the start of that caller's next
    day with calls, so a number that makes a large share of all calls is spread over its days.
    """
    calls = facts.where(F.col("datetime_appel").isNotNull() & F.col("numero_telephone_clean").isNotNull())
    latest = calls.agg(F.max(ty.clock_micros("datetime_appel"))).first()[0]
    day = F.col("datetime_appel").cast("date")
    moments = (
        calls.distinct()
        .groupBy(F.col("numero_telephone_clean").alias("caller"), day.alias("day"), ty.clock_micros("datetime_appel").alias("at"), "numero_court")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    later = Window.partitionBy("caller", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    moments = moments.withColumn("next", F.min("at").over(later))
    days = moments.groupBy("caller", "day").agg(F.min("at").alias("first"))
    following = days.select("caller", "day", F.lead("first").over(Window.partitionBy("caller").orderBy("day")).alias("next_day"))
    limit = F.col("at") + hours * _HOUR
    decided = moments.where(limit <= F.lit(latest)).join(following, ["caller", "day"])
    again = F.coalesce(F.coalesce("next", "next_day") <= limit, F.lit(False))
    return (
        decided.groupBy(ty.iso_year("day").alias("iso_year"), ty.iso_week("day").alias("semaine"), "numero_court")
        .agg(F.sum("n").alias("calls"), F.sum(F.when(again, F.col("n")).otherwise(0)).alias("followed_up"))
        .withColumn("resolution_rate", (F.col("calls") - F.col("followed_up")) / F.col("calls"))
    )


def peak_concurrent_calls(facts: DataFrame, longest: int = 86_400) -> DataFrame:
    """Per day and short number, the most calls in progress at once and when that was first reached.

    Columns: ``day``, ``numero_court``, ``peak_calls`` and ``peak_at``. Calls need a start time
    and a duration of 1 to ``longest`` seconds (a day at most); a call ends before the instant
    at which its duration is over. One that runs past midnight counts on both days.

    Starts and ends are added up for each instant before they are put in order, so a group
    holds a day's instants, however many calls there are.
    """
    start = F.col("datetime_appel")
    timed = start.isNotNull() & F.col("heure_appel").isNotNull() & F.col("duree_appel").between(1, longest)
    day = start.cast("date")
    midnight = F.date_add(day, 1).cast("timestamp_ntz")
    end = start + F.make_dt_interval(secs=F.col("duree_appel"))
    event = lambda d, at, change: F.struct(d.alias("day"), at.alias("at"), F.lit(change).alias("change"))
    same_day = F.when(end < midnight, F.array(event(day, start, 1), event(day, end, -1)))
    until_midnight = F.when(end == midnight, F.array(event(day, start, 1)))
    next_day = F.date_add(day, 1)
    overnight = F.array(event(day, start, 1), event(next_day, midnight, 1), event(next_day, end, -1))
    events = facts.where(timed).distinct().select("numero_court", F.explode(F.coalesce(same_day, until_midnight, overnight)).alias("e"))
    changes = events.groupBy("e.day", "numero_court", "e.at").agg(F.sum("e.change").alias("change"))
    so_far = Window.partitionBy("day", "numero_court").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("calls", F.sum("change").over(so_far))
    peak = F.min(F.struct((-F.col("calls")).alias("below"), "at")).alias("peak")
    return running.groupBy("day", "numero_court").agg(peak).select("day", "numero_court", (-F.col("peak.below")).alias("peak_calls"), F.col("peak.at").alias("peak_at"))


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    """Names without accents, format characters, white space and case."""

    def key(name: str) -> str:
        letters = unicodedata.normalize("NFD", name)
        return "".join(c for c in letters if unicodedata.category(c)[0] != "M" and unicodedata.category(c) != "Cf" and not c.isspace()).lower()

    return names.map(key)


def agent_name_map(facts: DataFrame) -> DataFrame:
    """Every spelling of an agent's name with the most used spelling of the same agent, and its calls.

    Columns: ``nom_agent``, ``agent`` and ``calls``. Spellings that differ only in accents,
    invisible characters, white space or case belong to one agent; of equally frequent ones
    the first in code-point order is chosen. Only distinct names are compared.
    """
    names = facts.where(F.col("nom_agent").isNotNull()).groupBy("nom_agent").agg(F.count(F.lit(1)).alias("calls"))
    same = Window.partitionBy("key").orderBy(F.desc("calls"), "nom_agent")
    keyed = names.withColumn("key", _name_key("nom_agent"))
    return keyed.select("nom_agent", F.first("nom_agent").over(same).alias("agent"), "calls")


# The decimal digits of every script but 0-9, and the ASCII digit that each one stands for.
_OTHER_DIGITS = "".join(c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
_THEIR_VALUES = "".join(str(unicodedata.decimal(c)) for c in _OTHER_DIGITS)


def caller_directory(facts: DataFrame, country: str = "33") -> DataFrame:
    """One row per caller with every way the number was written, so that all calls from it count together.

    Columns: ``caller``, ``numbers`` (the stored digits, in code-point order), ``calls``,
    ``first_call`` and ``last_call``. Digits of any script are read as 0-9. A number with
    the ``country`` code, after 00 or not, is the same as the national one: 0033199001234,
    330199001234 and 0199001234 are one caller. Rows equal in every column count once.

    Calls are added up for each stored number first, so only distinct numbers are compared.
    """
    at = F.col("datetime_appel")
    written = (
        facts.where(F.col("numero_telephone_clean").isNotNull())
        .distinct()
        .groupBy(F.col("numero_telephone_clean").alias("number"))
        .agg(F.count(F.lit(1)).alias("calls"), F.min(at).alias("first_call"), F.max(at).alias("last_call"))
    )
    digits = F.translate("number", _OTHER_DIGITS, _THEIR_VALUES)
    caller = F.regexp_replace(digits, rf"\A(?:00)?{country}0?([1-9][0-9]{{8}})\z", "0$1")
    return written.groupBy(caller.alias("caller")).agg(
        F.array_sort(F.collect_list("number")).alias("numbers"),
        F.sum("calls").alias("calls"),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    )


def date_order_by_file(values: DataFrame) -> DataFrame:
    """Per file, whether its slashed dates are day first or month first, and how many the standard reading gets wrong.

    ``values`` has ``source_file`` and the trimmed text ``date_appel``. Columns:
    ``source_file``, ``day_first_only`` and ``month_first_only`` (dates real in that order
    alone), ``either_order``, ``date_order`` (the order with more of them, NULL if equal) and
    ``misread``.
    """
    text = F.col("date_appel")
    slashed = text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    dated = values.select(
        "source_file",
        F.when(slashed, F.try_to_date(text, "d/M/yyyy")).alias("day_first"),
        F.when(slashed, F.try_to_date(text, "M/d/yyyy")).alias("month_first"),
        F.when(slashed, ty.parse_call_date(text)).alias("read"),
    )
    counted = lambda condition: F.count(F.when(F.expr(condition), 1))
    per = dated.groupBy("source_file").agg(
        counted("day_first is not null and month_first is null").alias("day_first_only"),
        counted("month_first is not null and day_first is null").alias("month_first_only"),
        counted("day_first is not null and month_first is not null").alias("either_order"),
        counted("day_first is not null and not (day_first <=> read)").alias("_misread_day"),
        counted("month_first is not null and not (month_first <=> read)").alias("_misread_month"),
    )
    day, month = F.col("day_first_only") > F.col("month_first_only"), F.col("day_first_only") < F.col("month_first_only")
    return per.select(
        "source_file",
        "day_first_only",
        "month_first_only",
        "either_order",
        F.when(day, "day_first").when(month, "month_first").alias("date_order"),
        F.when(day, F.col("_misread_day")).when(month, F.col("_misread_month")).alias("misread"),
    )
