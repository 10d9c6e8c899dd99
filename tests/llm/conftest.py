"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone light garden window paper silver morning letter market bridge winter music table forest engine number people water story".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, size string, shard string, key string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: prose, copies, near copies, nulls, blanks, one word, one very long text, equal ids."""
    rows: list[tuple[int | None, str | None]] = [(i, prose(i, 30 + 7 * i)) for i in range(1, 40)]
    rows += [(100 + i, prose(5, 65) + f" end{i}") for i in range(12)]
    rows += [(200, prose(7, 79)), (201, prose(7, 79).upper()), (202, None), (203, ""), (204, " \n\t "), (205, "word"), (206, "WORD"), (207, "a b é 漢字 \U0001f600")]
    rows += [(208, prose(300, 30_000)), (209, prose(9, 93)), (209, prose(9, 93)), (209, prose(400, 50)), (None, prose(8, 86)), (None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents; the extra columns have names that operators use for their own."""
    rows = [(i, t, (None, "en", "fr")[k % 3], (None, "web", "books", "web")[k % 4], "x", None, "y") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
