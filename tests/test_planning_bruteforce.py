"""Callers, staffing and late weeks against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from callsift.operators import contacts, ledger, staffing
from callsift.plans import facts
from callsift.schema import FACT_SCHEMA
from test_merges import table

FOLDERS = ["sf0.001", "odd"]
FACTS = FACT_SCHEMA.names


def fact_rows(spark, rows):
    """Fact rows from dicts of some columns; all invented for the test."""
    return spark.createDataFrame([tuple({"source_file": "f", **r}.get(c) for c in FACTS) for r in rows], FACT_SCHEMA)


def distinct(rows):
    return list({tuple(r[c] for c in FACTS): r for r in rows}.values())


def directory(rows):
    calls, times = defaultdict(Counter), defaultdict(list)
    for r in distinct(rows):
        if (number := r["numero_telephone_clean"]) is not None:
            read = "".join(str(unicodedata.decimal(c)) for c in number)
            m = re.fullmatch("(00)?330?([1-9][0-9]{8})", read)
            caller = "0" + m[2] if m else read
            calls[caller][number] += 1
            times[caller] += [r["datetime_appel"]] if r["datetime_appel"] else []
    return {(c, tuple(sorted(n)), n.total(), min(times[c], default=None), max(times[c], default=None)) for c, n in calls.items()}


def erlang_agents(load, handling):
    """The definition step by step: one agent more until enough calls are answered in time."""
    blocked, n = 1.0, 0
    while True:
        n += 1
        blocked = load * blocked / (n + load * blocked)
        if n > load:
            waits = n * blocked / (n - load * (1 - blocked))
            if 1 - waits * math.exp(-(n - load) * 20 / handling) >= 0.8:
                return n


def plan(rows):
    calls, seconds, days = Counter(), Counter(), defaultdict(set)
    for r in distinct(rows):
        at, court, talk, wrap = r["datetime_appel"], r["numero_court"], r["duree_appel"], r["duree_post_travail_agent"]
        if at and r["heure_appel"] is not None and court is not None and talk is not None and 1 <= talk <= 86_400:
            key = (court, at.isoweekday(), f"{at.hour:02}:{at.minute // 30 * 30:02}")
            calls[key] += 1
            seconds[key] += talk + (wrap if wrap is not None and 0 <= wrap <= 86_400 else 0)
            days[key[:2]].add(at.date())
    found = {}
    for key, n in calls.items():
        handling, d = seconds[key] / n, len(days[key[:2]])
        load = n * handling / (1800 * d)
        found[key] = (d, n, pytest.approx(handling), pytest.approx(load), erlang_agents(load, handling))
    return found


def late_weeks(rows, imported):
    total, late, files = Counter(), Counter(), defaultdict(set)
    for r in distinct(rows):
        day, name = r["date_appel"], r["source_file"]
        if day and name in imported:
            week = tuple(day.isocalendar()[:2])
            total[week] += 1
            monday = day - dt.timedelta(days=day.weekday())
            if imported[name] >= dt.datetime.combine(monday + dt.timedelta(days=8), dt.time()):
                late[week] += 1
                files[week].add(name)
    return {(*w, total[w], n, len(files[w]), max(imported[f] for f in files[w])) for w, n in late.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_match_plain_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = table(d, "call_facts")
    got = {(r.caller, tuple(r.numbers), *r[2:]) for r in facts.caller_directory(spark, d).collect()}
    assert got == directory(rows)
    assert {tuple(r[:3]): tuple(r[3:]) for r in facts.staffing_plan(spark, d).collect()} == plan(rows)
    imported = {r["file_name"]: r["imported_at"].replace(tzinfo=None) for r in table(d, "import_ledger")}
    assert {tuple(r) for r in facts.restated_weeks(spark, d).collect()} == late_weeks(rows, imported)


def test_one_caller_in_many_notations(spark):
    same = ["0199001234", "33199001234", "330199001234", "0033199001234", "00330199001234", "٠١٩٩٠٠١٢٣٤", "３３１９９００１２３４"]
    others = ["199001234", "3319900123", "33099001234", "44199001234", "𝟎𝟏"]
    rows = [{"numero_telephone_clean": n, "indice": i} for i, n in enumerate(same + others)]
    df = fact_rows(spark, rows)
    got = {r.caller: (r.numbers, r.calls) for r in contacts.caller_directory(df.union(df)).collect()}
    assert got["0199001234"] == (sorted(same), len(same))
    assert got["01"] == (["𝟎𝟏"], 1) and len(got) == 1 + len(others)


@pytest.mark.parametrize("load", [1e-6, 0.4, 1, 3, 17.5, 999.999, 40_000])
@pytest.mark.parametrize("handling", [1, 300, 90_000])
def test_agents_match_the_recurrence(load, handling):
    assert staffing.agents_needed(load, handling, 0.8, 20) == erlang_agents(load, handling)


def test_very_large_loads_need_a_little_more_than_their_size():
    agents = staffing.agents_needed(1e9, 300, 0.8, 20)
    assert 1e9 < agents < 1e9 + 2 * math.sqrt(1e9)


def test_a_week_is_late_from_tuesday_on(spark):
    monday = dt.date(2024, 12, 30)
    rows = [{"date_appel": monday, "source_file": f, "indice": i} for f in "abc" for i in range(2)]
    rows.append({"date_appel": monday - dt.timedelta(days=1), "source_file": "a"})
    names = [("a", "2025-01-06 23:59:59"), ("b", "2025-01-07 00:00:00")]
    recorded = spark.createDataFrame(names, "file_name string, at string").selectExpr("file_name", "cast(at as timestamp) imported_at")
    got = {tuple(r) for r in ledger.restated_weeks(fact_rows(spark, rows), recorded).collect()}
    assert got == {(2025, 1, 4, 2, 1, dt.datetime(2025, 1, 7)), (2024, 52, 1, 1, 1, dt.datetime(2025, 1, 6, 23, 59, 59))}
