"""Contact, concurrency, name and date-order reports against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from callsift.operators import contacts
from callsift.plans import facts, staged
from callsift.schema import FACT_SCHEMA
from test_merges import first_copies, table

FOLDERS = ["sf0.001", "odd"]
FACTS = FACT_SCHEMA.names


def made_up_calls(spark, calls):
    """Fact rows from (caller, start, seconds, short number, agent); all invented for the test."""
    rows = []
    for i, (caller, start, seconds, court, agent) in enumerate(calls):
        row = dict.fromkeys(FACTS)
        row |= {"numero_telephone_clean": caller, "datetime_appel": start, "duree_appel": seconds, "numero_court": court}
        row |= {"heure_appel": "x", "nom_agent": agent, "source_file": "f", "indice": i}
        rows.append(tuple(row[c] for c in FACTS))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def resolution(rows):
    calls = {tuple(r[c] for c in FACTS): r for r in rows if r["datetime_appel"] and r["numero_telephone_clean"]}.values()
    limit, latest = dt.timedelta(hours=168), max((r["datetime_appel"] for r in calls), default=None)
    times = defaultdict(set)
    for r in calls:
        times[r["numero_telephone_clean"]].add(r["datetime_appel"])
    total, again = Counter(), Counter()
    for r in calls:
        at = r["datetime_appel"]
        if at + limit <= latest:
            key = (*at.isocalendar()[:2], r["numero_court"])
            total[key] += 1
            again[key] += any(at < t <= at + limit for t in times[r["numero_telephone_clean"]])
    return {(*k, n, again[k], (n - again[k]) / n) for k, n in total.items()}


def peaks(rows):
    calls = {tuple(r[c] for c in FACTS): r for r in rows}.values()
    spans = defaultdict(list)
    for r in calls:
        start, seconds = r["datetime_appel"], r["duree_appel"]
        if start and r["heure_appel"] is not None and seconds and 1 <= seconds <= 86_400:
            end = start + dt.timedelta(seconds=seconds)
            day = dt.datetime.combine(start.date(), dt.time())
            while day < end:
                spans[(day.date(), r["numero_court"])].append((max(start, day), end))
                day += dt.timedelta(days=1)
    found = set()
    for key, group in spans.items():
        best = max((sum(s <= at < e for s, e in group), -i, at) for i, at in enumerate(sorted({s for s, _ in group})))
        found.add((*key, best[0], best[2]))
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_match_plain_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = table(d, "call_facts")
    assert {tuple(r) for r in facts.first_contact_resolution(spark, d).collect()} == resolution(rows)
    assert {tuple(r) for r in facts.peak_concurrent_calls(spark, d).collect()} == peaks(rows)

    calls = Counter(r["nom_agent"] for r in rows if r["nom_agent"] is not None)
    key = lambda n: re.sub(r"\s", "", "".join(c for c in unicodedata.normalize("NFD", n) if unicodedata.category(c) not in ("Mn", "Mc", "Me", "Cf"))).lower()
    groups = defaultdict(list)
    for name in calls:
        groups[key(name)].append(name)
    want = {(n, min(groups[key(n)], key=lambda x: (-calls[x], x)), calls[n]) for n in calls}
    assert {tuple(r) for r in facts.agent_name_map(spark, d).collect()} == want


def test_follow_ups_at_their_limits(spark):
    t = dt.datetime(2024, 12, 30, 9)
    hours = lambda n, s=0: t + dt.timedelta(hours=n, seconds=s)
    calls = [("1", t, 1, 5, None), ("1", hours(168), 1, 6, None), ("2", t, 1, 5, None), ("2", hours(168, 1), 1, 5, None)]
    calls += [("3", t, 1, None, None), ("3", t, 1, 5, None), ("4", t, 1, 5, None), ("4", hours(1), 1, 5, None), ("9", hours(400), 1, 5, None)]
    df = made_up_calls(spark, calls)
    got = {tuple(r) for r in contacts.first_contact_resolution(df.union(df)).collect()}
    rows = [r.asDict() for r in df.collect()]
    assert got == resolution(rows)
    # Caller 1 calls again in time, caller 2 a second too late, caller 3 only at the same instant.
    assert (2025, 1, 5, 5, 2, 0.6) in got and (2025, 1, None, 1, 0, 1.0) in got


def test_calls_in_progress_around_midnight(spark):
    day = dt.datetime(2024, 2, 28)
    at = lambda h, m=0, s=0: day + dt.timedelta(hours=h, minutes=m, seconds=s)
    calls = [("1", at(0), 86_400, 1, None), ("1", at(23, 59), 120, 1, None), ("1", at(23), 3_600, 1, None), ("1", at(24), 60, 1, None)]
    calls += [("1", at(9), 60, 2, None), ("2", at(9, 1), 60, 2, None), ("2", at(9), 0, 2, None), ("2", at(9), 86_401, 2, None)]
    df = made_up_calls(spark, calls)
    got = {tuple(r) for r in contacts.peak_concurrent_calls(df).collect()}
    assert got == peaks([r.asDict() for r in df.collect()])
    assert (dt.date(2024, 2, 29), 1, 2, dt.datetime(2024, 2, 29)) in got
    assert (dt.date(2024, 2, 28), 2, 1, at(9)) in got


def real(a, b, year):
    try:
        return dt.date(year, b, a)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_date_order_matches_plain_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = defaultdict(Counter)
    for r in first_copies(table(d, "call_lines")):
        c, value = counts[r["source_file"]], r["date_appel"]
        value = None if value in (None, "", "NA", "NULL") else value.strip()
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", value or "")
        if m:
            a, b, year = map(int, m.groups())
            day_first, month_first = real(a, b, year), real(b, a, year)
            c[(day_first is not None, month_first is not None)] += 1
            c["misread"] += day_first is not None and day_first != month_first
    want = set()
    for name, c in counts.items():
        day, month = c[(True, False)], c[(False, True)]
        order = "day_first" if day > month else "month_first" if day < month else None
        want.add((name, day, month, c[(True, True)], order, c["misread"] if day > month else 0 if day < month else None))
    assert {tuple(r) for r in staged.date_order_by_file(spark, d).collect()} == want
