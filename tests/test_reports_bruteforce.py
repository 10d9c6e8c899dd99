"""Reports and round trips checked against plain Python or exact Spark equivalents."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsift.functions.text import sanitize_name_py
from callsift.operators.cleaning import clean_calls
from callsift.plans import facts, landing, loading, staged

from test_cleaning_bruteforce import TIME, clean_text, digits, parse_date, to_int
from test_files_bruteforce import csv_files, header_of
from test_parsing_bruteforce import decode

INTS = ("numero_court", "duree_appel", "duree_prise_en_charge", "duree_post_travail_agent", "indice", "raccrochage")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_quality_report(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    tokens = ("", "NA", "NULL")
    for r in pq.read_table(os.path.join(d, "call_lines.parquet")).to_pylist():
        w = want[r["source_file"]]
        t = {c: clean_text(r[c], tokens) for c in ("date_appel", "heure_appel", "numero_telephone", *INTS)}
        w[0] += 1
        w[1] += t["date_appel"] is not None and parse_date(t["date_appel"]) is None
        w[2] += t["heure_appel"] is not None and TIME.fullmatch(t["heure_appel"]) is None
        w[3] += sum(t[c] is not None and to_int(t[c]) is None for c in INTS)
        w[4] += t["numero_telephone"] is not None and digits(t["numero_telephone"]) is None
    got = {r.source_file: list(r)[1:] for r in staged.cleaning_quality_report(spark, d).collect()}
    assert got == {k: v for k, v in want.items()}


def test_header_layouts(spark, sf001):
    want = defaultdict(list)
    for f in csv_files(sf001):
        want[tuple(sanitize_name_py(h) for h in header_of(decode(f["content"], False)))].append(f["file_id"])
    got = {tuple(r.layout): (r.files, list(r.file_ids)) for r in landing.header_layouts(spark, sf001).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in want.items()}


def test_bulk_append_reads_back_the_cleaned_lines(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "call_lines.parquet"))
    want = clean_calls(lines).drop("line_id", "line_no")
    got = loading.bulk_append(spark, sf001)
    assert got.columns[-1] == "source_file" and dict(got.dtypes)["date_appel"] == "date"
    want = want.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_jdbc_append_reads_back_the_cleaned_lines(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "call_lines.parquet"))
    got = loading.jdbc_append(spark, sf0001)
    want = clean_calls(lines).drop("line_id", "line_no").select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_approximate_reports_within_their_bounds(spark, sf001):
    f = spark.read.parquet(os.path.join(sf001, "call_facts.parquet"))
    rows = f.where("date_appel IS NOT NULL AND numero_telephone_clean IS NOT NULL").select(
        F.extract(F.lit("YEAROFWEEK"), "date_appel").alias("y"), F.weekofyear("date_appel").alias("w"),
        "numero_telephone_clean").collect()
    exact = Counter()
    for k in {(r.y, r.w, r.numero_telephone_clean) for r in rows}:
        exact[(k[0], k[1])] += 1
    for r in facts.approx_distinct_callers_per_week(spark, sf001).collect():
        assert abs(r.callers - exact[(r.iso_year, r.semaine)]) <= 0.05 * exact[(r.iso_year, r.semaine)]
    groups = defaultdict(list)
    for r in f.where("duree_appel IS NOT NULL").select("numero_court", "duree_appel").collect():
        groups[r.numero_court].append(r.duree_appel)
    for r in facts.approx_duration_quantiles(spark, sf001).collect():
        vals = sorted(groups[r.numero_court])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
