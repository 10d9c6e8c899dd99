"""How many agents a short number needs, from the calls of the past."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_SECONDS = 1800


def waiting_chance(agents: int, load: float) -> float:
    """The chance that a call has to wait (Erlang C), for more ``agents`` than ``load``.

    The inverse of the blocking chance is a sum of products of (agents - i) / load. They
    vanish after some multiple of the load's square root, so large loads need few of them.
    """
    spare = agents - load
    terms = min(agents, math.ceil(spare + math.sqrt(spare * spare + 80 * load)) + 10)
    blocked = 1 / (1 + np.cumprod((agents - np.arange(terms)) / load).sum())
    return agents * blocked / (agents - load * (1 - blocked))


def agents_needed(load: float, handling_seconds: float, share: float, within: float) -> int:
    """The fewest agents, more than ``load``, with whom ``share`` of calls are answered ``within`` seconds."""

    def enough(agents: int) -> bool:
        late = waiting_chance(agents, load) * math.exp(-(agents - load) * within / handling_seconds)
        return 1 - late >= share

    least = math.floor(load) + 1
    step = 1
    while not enough(least + step - 1):
        step *= 2
    low, high = least + step // 2, least + step - 1  # the answer lies between them
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return high


def staffing_plan(facts: DataFrame, share: float = 0.8, within: float = 20, longest: int = 86_400) -> DataFrame:
    """Agents needed per short number and half hour of the week to answer ``share`` of calls ``within`` seconds.

    Columns: ``numero_court``, ``weekday`` (1 is Monday), ``slot`` (when the half hour begins),
    ``days`` (dates of that weekday with calls), ``calls``, ``handling_seconds`` (mean talk and
    wrap-up time), ``load`` (calls in progress on average) and ``agents``. Calls need a start
    time, a short number and a duration of 1 to ``longest`` seconds; a wrap-up time outside 0
    to ``longest`` counts as 0. Rows equal in every column count once.

    Calls are added up by date and slot first; agents are worked out for the plan's rows only.
    """

    @F.pandas_udf("bigint")
    def agents(load: pd.Series, handling: pd.Series) -> pd.Series:
        return pd.Series([agents_needed(a, h, share, within) for a, h in zip(load, handling)], dtype="int64")

    start = F.col("datetime_appel")
    timed = start.isNotNull() & F.col("heure_appel").isNotNull() & F.col("numero_court").isNotNull()
    wrap_up = F.when(F.col("duree_post_travail_agent").between(0, longest), F.col("duree_post_travail_agent")).otherwise(0)
    half = F.when(F.minute(start) < 30, ":00").otherwise(":30")
    slots = (
        facts.where(timed & F.col("duree_appel").between(1, longest))
        .distinct()
        .groupBy("numero_court", start.cast("date").alias("day"), F.concat(F.lpad(F.hour(start).cast("string"), 2, "0"), half).alias("slot"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum(F.col("duree_appel") + wrap_up).alias("seconds"))
        .withColumn("weekday", F.weekday("day") + 1)
    )
    days = slots.groupBy("numero_court", "weekday").agg(F.count_distinct("day").alias("days"))
    plan = slots.groupBy("numero_court", "weekday", "slot").agg(F.sum("calls").alias("calls"), F.sum("seconds").alias("seconds"))
    loads = plan.join(days, ["numero_court", "weekday"]).select(
        "numero_court",
        "weekday",
        "slot",
        "days",
        "calls",
        (F.col("seconds") / F.col("calls")).alias("handling_seconds"),
        (F.col("seconds") / (SLOT_SECONDS * F.col("days"))).alias("load"),
    )
    return loads.withColumn("agents", agents("load", "handling_seconds"))
