"""Repeated lines, ranked search and spelling variants against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from callsift.llm import ranking, repeatedlines, spelling

SPACES = " \t\n\x0b\x0c\r"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def pages(spark):
    """Texts with shared lines in several spellings, some very common, some twice in a document; ids may be null or equal."""
    rng = random.Random(11)
    footer = ["All rights reserved, Example Ltd.", "Read our ÉTAT des lieux page first", "exactly twenty chars", "only nineteen chars"]
    rows: list[tuple[int | None, str | None]] = [(1000, None), (1001, ""), (1002, "\n\n"), (1003, " \t")]
    for i in range(300):
        lines = [f"line {rng.randrange(400)} of some length to count" for _ in range(rng.randrange(6))]
        lines += [rng.choice([str.upper, str.lower, str.title])(f) + rng.choice(["", " ", "\r"]) for f in footer if rng.random() < 0.5]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += [(None, footer[0]), (7, footer[0]), (2000, "\n".join([footer[0]] * 20_000)), (2001, footer[0] + "\n\n" + footer[0])]
    return rows


def kept_lines(rows, min_docs=3, min_chars=20):
    key = lambda line: lower(line.strip(SPACES))
    held = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held[k].append(-1 if i is None else i)
    for i, text in rows:
        lines = (text or "").split("\n")
        stays = [x for x in lines if len(key(x)) < min_chars or len(held[key(x)]) < min_docs or (-1 if i is None else i) == max(held[key(x)])]
        yield i, "\n".join(stays), len(lines), len(lines) - len(stays)


def test_repeated_lines_match_plain_python(spark, pages):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in pages], "doc_id bigint, text string, hash string, row int").repartition(5)
    found = repeatedlines.without_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert Counter(map(tuple, found.collect())) == Counter(kept_lines(pages))


def test_frequent_lines_are_found_by_either_join(spark, pages, monkeypatch):
    """With a low bound on the broadcast lines, most lines take the other join."""
    monkeypatch.setattr(repeatedlines, "MOST_FREQUENT", 3)
    docs = spark.createDataFrame(pages, "doc_id bigint, text string")
    assert Counter(map(tuple, repeatedlines.without_repeated_lines(docs).collect())) == Counter(kept_lines(pages))


def test_repeated_lines_of_the_documents_table(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()]
    want = Counter((i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, dropped in kept_lines(rows))
    assert Counter(map(tuple, repeatedlines.repeated_lines_of_documents(spark, odd_dir).collect())) == want


def ranks(rows, items, top=10):
    terms = [Counter(TERM.findall(lower(text or ""))) for _, text in rows]
    holding = [(i, c, sum(c.values())) for (i, _), c in zip(rows, terms) if c]
    n_docs, total = len(holding), sum(n for _, _, n in holding)
    df = Counter(w for _, c, _ in holding for w in c)
    for item, text in set(items):
        scores = []
        query = Counter(TERM.findall(lower(text or "")))
        for i, c, n in holding:
            m = 25 + 75 * n * n_docs // total
            score = sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, r in query.items())
            scores.append((-score, i is None, i or 0))
        best = [s for s in sorted(scores) if s[0] < 0][:top]
        yield from ((item, k + 1, None if unnamed else i, -s) for k, (s, unnamed, i) in enumerate(best))


@pytest.mark.parametrize("cells", [1 << 25, 1 << 12])
def test_ranked_search_matches_scoring_every_document(spark, docs, texts, monkeypatch, cells):
    monkeypatch.setattr(ranking, "CELLS", cells)
    rng = random.Random(3)
    long = " ".join(t for _, t in texts[:30])
    items = [(k, " ".join(rng.choice(long.split()) for _ in range(rng.randrange(1, 90)))) for k in range(25)]
    items += [(30, None), (31, ""), (32, "unheardof"), (33, "漢字 É é \U0001f600"), (34, long), (34, "river"), (0, items[0][1]), (None, "word WORD a-b")]
    found = ranking.ranked_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(ranks(texts, items))


def test_ranked_search_in_several_blocks_of_queries(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_CHARS", 20)
    items = [(1, "river stone light"), (2, "morning letters"), (3, "water story and wine")]
    found = ranking.ranked_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(ranks(texts, items))


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def variants(words: list[str]):
    n = {w: c for w, c in Counter(words).items() if len(w) >= 7 and c >= 2}
    close = {w: [x for x in n if abs(len(x) - len(w)) < 2 and near(w, x)] for w in n}
    best = {w: min(c, key=lambda x: (-n[x], x)) for w, c in close.items() if c}
    form = {w: x for w, x in best.items() if n[x] >= 10 * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], len(close[w]), n.get(form.get(w))


@pytest.mark.parametrize("longest", [24, 2])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, longest):
    """Words that share stems and endings, in chains of ever rarer spellings, and two very long ones."""
    monkeypatch.setattr(spelling, "LONGEST_LIST", longest)
    rng = random.Random(4)
    words = ["x" * 30_000] * 3 + ["x" * 30_001] * 40 + ["short"] * 9 + ["once" * 3]
    for _ in range(120):
        word, n = "inter" + "".join(rng.choice("abé") for _ in range(rng.randrange(2, 8))) + rng.choice(["", "tion"]), 2000
        while n > 1:
            words += [word] * n
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "z", "ab", word[k] * 2]) + word[k + 1 :]
            n //= rng.choice([3, 12])
    table = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")
    assert Counter(map(tuple, spelling.spelling_variants(table).collect())) == Counter(variants(words))


def test_letter_runs_are_whole(spark):
    rows = [(1, "Straße déjà-vu ÉTUDIANT1 running"), (2, None), (None, "Abcdefg abcdef ABCDEFGH_x")]
    found = spelling.letter_runs(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.word for r in found) == ["abcdefg", "abcdefgh", "running", "Étudiant"]


def test_without_documents(spark, no_docs):
    items = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    assert repeatedlines.without_repeated_lines(no_docs).isEmpty()
    assert ranking.ranked_documents(no_docs, items).isEmpty()
    assert ranking.ranked_documents(no_docs, items.limit(0)).isEmpty()
    assert spelling.spelling_variants(spelling.letter_runs(no_docs)).isEmpty()
