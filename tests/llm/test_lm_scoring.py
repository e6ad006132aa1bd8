"""Language-model scores against counts made one symbol at a time."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from kitledger.llm.lm_scoring import ORDER, SMOOTHING, SYMBOLS, half, model_scores, score_by_models
from kitledger.sources.tables import read_table


def plain_losses(texts: list[str], scale: float = 1.0):
    def grams(text):
        data = b" " * (ORDER - 1) + text.encode()
        return [data[k:k + ORDER] for k in range(len(data) - ORDER + 1)]
    seen, contexts = Counter(), Counter()
    for gram in (g for t in texts for g in grams(t)):
        for k in range(ORDER):
            seen[gram[k:]] += scale
            contexts[gram[k:-1], ORDER - k] += scale
    def likely(gram):
        if not gram:
            return 1 / SYMBOLS
        return (seen[gram] + SMOOTHING * likely(gram[1:])) / (contexts[gram[:-1], len(gram)] + SMOOTHING)
    return lambda text: -sum(math.log(likely(g)) for g in grams(text)) / len(text.encode())


def test_equals_plain_counts(spark):
    assert ORDER == 5 and SYMBOLS == 256
    texts = [(1, "the cat sat"), (2, "THE CAT!! 12"), (3, "\u00e9t\u00e9 \u00e0 la"), (4, ""), (5, None), (6, "a"), (1, "the cat sat"), (None, "on the mat"),
             *[(k, f"the cat no {k}") for k in range(10, 30)]]
    docs = spark.createDataFrame([(*r, 0.0) for r in texts], "doc_id long, text string, score double").repartition(3)
    side = {(r.doc_id, r.text): r.half for r in docs.select("doc_id", "text", half(F.col("doc_id"), F.col("text")).alias("half")).collect()}
    chosen = {1, *range(10, 20)}
    got = score_by_models(docs, spark.createDataFrame([(1,), (99,), (None,), *[(k,) for k in chosen]], "doc_id long")).collect()
    models = []
    for scored in (0, 1):
        known = [(i, t) for i, t in texts if t and side[i, t] != scored]
        like = [t for i, t in known if i in chosen]
        size = lambda some: sum(len(t.encode()) for t in some)
        models.append((plain_losses(like), plain_losses([t for _, t in known], size(like) / size([t for _, t in known]))))
        assert like
    want = dict(texts)
    assert len(got) == len(texts)
    for r in got:
        text = want[r.doc_id]
        if not text:
            assert (r.symbols, r.target_loss, r.score) == (0, None, None)
        else:
            target, background = models[side[r.doc_id, text]]
            assert math.isclose(r.target_loss, target(text), rel_tol=1e-5) and math.isclose(r.background_loss, background(text), rel_tol=1e-5)
            assert math.isclose(r.score, r.background_loss - r.target_loss, abs_tol=1e-9)
    assert score_by_models(docs.limit(0), docs.limit(0)).collect() == []


def test_membership_does_not_show(spark, sf):
    """A random target has nothing in common but being the target, so its documents score like all others."""
    docs = read_table(spark, sf, "documents").dropDuplicates(["text"])
    scores = score_by_models(docs, docs.where("crc32(cast(doc_id as string)) % 20 = 3")).where("score is not null").collect()
    inside = {r.doc_id for r in docs.where("crc32(cast(doc_id as string)) % 20 = 3").collect()}
    target, others = ([r.score for r in scores if (r.doc_id in inside) == side] for side in (True, False))
    higher = sum(t > o for t in target for o in others) / (len(target) * len(others))
    assert len(target) > 30 and 0.4 < higher < 0.6


def test_every_symbol_counts(spark):
    """Texts that differ only in digits, capitals, signs or accents are told apart."""
    pairs = [("room 11 11", "room 22 22"), ("ABBA ABBA", "BAAB BAAB"), ("a+b+c", "a<b<c"), ("\u00e0 \u00e0 \u00e0", "\u00f0 \u00f0 \u00f0")]
    # Each text comes under many ids, so both halves have it.
    docs = spark.createDataFrame([(100 * copy + 2 * k + side, text) for copy in range(12) for k, pair in enumerate(pairs) for side, text in enumerate(pair)],
                                 "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_by_models(docs, docs.where("doc_id % 2 = 0")).collect()}
    assert all(scores[2 * k] > scores[2 * k + 1] + 0.01 for k in range(len(pairs)))


def test_good_documents_score_higher(spark, sf):
    quality = {r.doc_id: r.quality for r in read_table(spark, sf, "labels").collect()}
    scores = {r.doc_id: r.score for r in model_scores(spark, sf).collect() if r.doc_id in quality}
    good, bad = ([s for i, s in scores.items() if quality[i] == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.8 * len(good) * len(bad)
