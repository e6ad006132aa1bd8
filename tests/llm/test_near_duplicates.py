"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from kitledger.llm.near_duplicates import near_duplicates


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)]
    found: list[tuple[int, str | None]] = []
    passage = rng.choices(vocabulary, k=60)  # shared by many documents
    for base in range(12):
        text = rng.choices(vocabulary, k=rng.choice([7, 30, 90, 200]))
        for copy in range(rng.choice([1, 2, 6, 14])):
            edited = list(text)
            for _ in range(copy % 4):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            found.append((len(found), " ".join(edited)))
    for _ in range(30):
        own = rng.choices(vocabulary, k=rng.choice([8, 15, 40]))
        found.append((len(found), "\n".join(passage + own)))
    odd = [None, "", " \t\n", "one two", "ONE  two", "one two three", "é É", "É É", "x" * 5000, "x" * 5000]
    return found + [(1000 + i, t) for i, t in enumerate(odd)]


def test_components_equal_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_every_row_is_returned_once_with_odd_input(spark):
    rows = [(1, "a b c d e f", 9, "s"), (1, "a b c d e f", 9, "s"), (None, "a b c d e f", 1, None), (None, None, 2, "t"),
            (2, "a b c d e f", 0, "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long, bucket string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True),
                          (2, 2, 1, False)], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
