"""Quality scores: held-out accuracy, isotonic fits and odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from kitledger.llm.quality import isotonic, quality_scores, score_quality
from kitledger.sources.tables import read_table


def test_held_out_accuracy(spark, sf):
    truth = {r.doc_id: r.quality for r in read_table(spark, sf, "labels").collect()}
    got = quality_scores(spark, sf).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
               and r.predicted == (r.score >= 0.7) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    good, bad = ([r.score for r in held if truth[r.doc_id] == q] for q in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.9
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.9


def test_isotonic_equals_min_max_formula():
    rng = np.random.default_rng(2)
    y, w = rng.normal(size=40), rng.uniform(0.5, 3, 40)
    mean = lambda a, b: np.average(y[a:b + 1], weights=w[a:b + 1])
    want = [max(min(mean(a, b) for b in range(i, 40)) for a in range(i + 1)) for i in range(40)]
    assert np.allclose(isotonic(y, w), want)


def test_odd_rows(spark):
    rows = [(k, "Some plain words, said well. " * (k % 5 + 1) if k % 2 else "$$$ ### %%% " * (k % 5 + 1), 0.0) for k in range(200)]
    rows += [(300, None, 0.0), (301, "", 0.0), (None, "words", 0.0), (1, "twice", 0.0), (302, "x" * 100_000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, k % 2, None) for k in range(190)] + [(191, None, None), (None, 1, None)],
                                   "doc_id long, quality int, text string")
    got = score_quality(docs, labels).collect()
    assert len(got) == len(rows)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id is not None and 1 < r.doc_id < 200)
    assert len({r.score for r in got if r.doc_id in (300, 301)}) == 1
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []
