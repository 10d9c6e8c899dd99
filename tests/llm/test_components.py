"""Connected components against a plain search, in one go and link by link."""

from __future__ import annotations

import glob
import random

from callsift.llm.components import components, joined
from callsift.session import work_root


def plain(links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node reaches."""
    lowest = {n: n for link in links for n in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_components_with_links_that_come_later(spark):
    rng = random.Random(3)
    first = [(i, i + 1) for i in range(100, 120)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(30)]
    first = [(a, b) for a, b in first if a != b]
    later = [(110, 5), (700, 701), (701, 3), (-4, 120)]
    table = lambda links: spark.createDataFrame(links, "a bigint, b bigint")
    found = components(table(first))
    assert sorted(map(tuple, found.collect())) == sorted(plain(first).items())
    assert sorted(map(tuple, joined(found, table(later)).collect())) == sorted(plain(first + later).items())


def test_components_that_are_known_take_one_pass(spark):
    stored = lambda: len(glob.glob(f"{work_root(spark).removeprefix('file:')}/callsift-runs/links-*"))
    links = spark.createDataFrame([(i, i + 1) for i in range(50)], "a bigint, b bigint")
    found = components(links)
    before = stored()
    again = joined(found, links.limit(0))
    assert stored() - before == 2  # the links as they come, and one pass that changes nothing
    assert {r.component for r in again.collect()} == {0}


def test_no_links_have_no_components(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()
