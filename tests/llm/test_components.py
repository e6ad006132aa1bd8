"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from kitledger.llm.components import connected_components


def test_random_paths_and_stars(spark):
    rng = random.Random(12)
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3), (8, None)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    links += [(b, a) for a, b in links[::3]]
    rng.shuffle(links)
    group: dict[int, int] = {}

    def root(x: int) -> int:
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(group) and {r.node: r.component for r in got} == {x: root(x) for x in group}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
