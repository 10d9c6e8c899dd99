"""Merges of staged lines into the fact table, against plain Python (sf0.01, odd)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from callsift.plans import loading

from test_cleaning_bruteforce import clean_row


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def first_copies(lines):
    best = {}
    for r in lines:
        k = (r["source_file"], r["line_no"])
        if k not in best or (r["landed_at"], r["line_id"]) < (best[k]["landed_at"], best[k]["line_id"]):
            best[k] = r
    return list(best.values())


def fact_tuple(r):
    return tuple(r[c] for c in ("date_appel", "heure_appel", "numero_telephone", "numero_court", "duree_appel",
                                "duree_prise_en_charge", "duree_post_travail_agent", "indice", "raccrochage",
                                "nom_agent", "type_appel", "semaine", "datetime_appel", "numero_telephone_clean",
                                "source_file"))


def cleaned(r):
    c = clean_row(r, ("", "NA", "NULL"))
    return tuple(c[3:]) + (r["source_file"],)


def norm(rows):
    def fix(v):
        return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v

    return sorted((tuple(fix(v) for v in r) for r in rows), key=repr)


def expected(data_dir, replace_names):
    lines = [r for r in table(data_dir, "call_lines") if r["source_file"] in replace_names]
    kept = [fact_tuple(r) for r in table(data_dir, "call_facts") if r["source_file"] not in replace_names]
    return kept + [cleaned(r) for r in first_copies(lines)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_staged_lines(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    ledger = {r["file_name"] for r in table(d, "import_ledger")}
    new = {r["source_file"] for r in table(d, "call_lines")} - ledger
    got = [tuple(r) for r in loading.load_staged_lines(spark, d).collect()]
    assert norm(got) == norm(expected(d, new))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reload_resent_files(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    resent = {r["source_file"] for r in table(d, "call_lines")}
    got = [tuple(r) for r in loading.reload_resent_files(spark, d).collect()]
    assert norm(got) == norm(expected(d, resent))
