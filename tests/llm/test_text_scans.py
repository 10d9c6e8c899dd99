"""Secrets, pseudonyms and licences in unusual texts. All credentials and personal values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import re
import time

import pytest

from callsift.llm import credentials, licences, pseudonyms

KEY = b"a key made up for the tests"


def test_a_text_does_not_hide_the_secrets_of_the_next(spark):
    key = "AKIA" + "ABCDEFGH" * 2
    texts = ["ends in secre", "token=abcdefghijklmnop", "ends in AKI", key, "to", "ken", "pass", "password: abcdefghijkl"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = {r.doc_id: (r.n_assign, r.n_access) for r in credentials.find_secrets(docs, credentials.train_models(docs)).collect()}
    assert found == {i: (int(i in (1, 7)), int(i == 3)) for i in range(len(texts))}


@pytest.mark.parametrize("text", ["a" * 10**6, "." * 10**6, "a." * 10**5 + "@", "1" * 10**6, "licence " + "." * 10**6 + "x", "@" * 10**5, "1 a " * 10**5])
def test_long_runs_take_no_time(text):
    known = {licences.normalised(s): name for name, s in licences.SENTENCES.items()}
    began = time.process_time()
    assert pseudonyms.pseudonymise(text, KEY) == (text, [])
    assert licences._sentences(text, known, licences._beginnings(known)) == []
    assert time.process_time() - began < 3


def pseudonym(text):
    new, kinds = pseudonyms.pseudonymise(text, KEY)
    assert kinds and new != text
    assert pseudonyms.pseudonymise(new, KEY, back=True)[0] == text
    return new


def test_equal_phone_numbers_stay_linked_in_every_layout():
    digits = {re.sub(r"\D", "", pseudonym(t)) for t in ("+33 1 99 00 12 34", "+33199001234", "+33-1-99-00-12-34", "+33 (1) 99 00 12 34")}
    assert len(digits) == 1 and digits.pop().startswith("33")


def test_equal_dates_stay_linked_in_every_notation():
    for day in (dt.date(1984, 3, 4), dt.date(1984, 12, 31), dt.date(2001, 11, 10), dt.date(1999, 1, 20)):
        y, m, d = day.timetuple()[:3]
        notations = {"ymd": (f"{day}", f"{y}/{m:02}/{d:02}"), "dmy": (f"{d:02}.{m:02}.{y}", f"{d}.{m}.{y}", f"{d}/{m}/{y}")}
        new = {tuple(map(int, re.split(r"\D", pseudonym(t)))) for t in notations["ymd"]}
        new |= {tuple(map(int, re.split(r"\D", pseudonym(t))))[::-1] for t in notations["dmy"]}
        if d > 12:
            month, day_, year = map(int, pseudonym(f"{m}/{d}/{y}").split("/"))
            new.add((year, month, day_))
        assert len(new) == 1


def test_dates_of_a_notation_stay_different():
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=i) for i in range(0, 3000, 7)]
    assert len({pseudonym(f"{d.day}.{d.month}.{d.year}") for d in days}) == len(days)


def test_addresses_beside_other_values():
    text = "12/31/1984name.x@example.org, a@b@example.com .@example.org"
    new, kinds = pseudonyms.pseudonymise(text, KEY)
    assert kinds.count("email") == 2 and "name.x" not in new
    assert pseudonyms.pseudonymise(new, KEY, back=True)[0] == text


def test_licences_that_name_their_work_or_holder(spark):
    s = licences.SENTENCES
    bsd = " ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    names = s["bsd-names"]
    texts = {
        "BSD-3-Clause": [f"{bsd} {names.replace('the copyright holder', holder)}" for holder in ("Example Inc.", "the University of Example", "Example\n * Ltd.,")],
        "BSD-2-Clause": [bsd],
        "MIT": ["This project is licensed under the MIT License.", "# SPDX-License-Identifier: MIT\nimport x", "The example library is released under the MIT License."],
        "GPL-3.0-or-later": ["// SPDX-License-Identifier: GPL-3.0-or-later\n"],
        "GPL-3.0-only": [s["gpl3-notice"]],
    }
    rows = list(itertools.chain.from_iterable([(name, t) for t in group] for name, group in texts.items()))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id bigint, text string")
    assert [r.licences for r in licences.find_licences(docs).orderBy("doc_id").collect()] == [[name] for name, _ in rows]
