"""Domain posteriors and rates: accuracy, targets met, limits and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from kitledger.llm.mixing import TARGETS, _rates, fit_rates, label_domains, mix_documents, mixed_documents
from kitledger.sources.tables import read_table


def test_documents_meet_targets(spark, sf):
    rows = mixed_documents(spark, sf).collect()
    assert len(rows) == read_table(spark, sf, "documents").count()
    tokens, domains, rate = (np.array([r[c] for r in rows]) for c in ("tokens", "domains", "rate"))
    got = (tokens * rate) @ domains / tokens.sum()
    assert np.allclose(got, list(TARGETS.values()), atol=1e-3) and (rate >= 0).all()
    assert all(r.copies in (int(r.rate), int(r.rate) + 1) for r in rows)
    truth = {r.doc_id: r.domain for r in label_domains(read_table(spark, sf, "labels")).collect()}
    of = [(list(TARGETS)[int(np.argmax(r.domains))], truth[r.doc_id]) for r in rows if r.doc_id in truth]
    assert np.mean([a == b for a, b in of]) > 0.85
    assert np.mean([r.rate for r in rows if truth.get(r.doc_id) == "good"]) > 3 * np.mean([r.rate for r in rows if truth.get(r.doc_id) == "toxic"])


@pytest.mark.parametrize("shares", [[0.5, 0.5], [0.9, 0.1], [1.0, 0.0]])
def test_rates_equal_least_squares(spark, shares):
    rng = np.random.default_rng(3)
    first, tokens = rng.uniform(0.05, 1, 300), rng.integers(1, 500, 300)
    frame = spark.createDataFrame([(int(t), [float(p), float(1 - p)]) for t, p in zip(tokens, first, strict=True)],
                                  "tokens long, domains array<double>")
    domains = np.column_stack([first, 1 - first])
    rate, _ = _rates(domains, fit_rates(frame, np.array(shares)))
    reached = (tokens * rate) @ domains / tokens.sum()
    assert (rate >= 0).all()
    if shares[1]:
        assert np.allclose(reached, shares, atol=1e-3)
    else:  # no document is certain, so the target cannot be met; only the surest are left
        assert reached[0] / reached.sum() > 0.9 and set(np.argsort(-first)[:5]) <= set(np.flatnonzero(rate))


def test_odd_rows(spark):
    rows = [(k, "fine words here" if k % 2 else "ugly stuff there", 1.0) for k in range(60)] + [(70, None, 0.0), (71, "", 0.0), (None, "x", 0.0), (1, "fine", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate double")
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(40)] + [(41, None, None), (None, 1, 0), (999, 1, 0)], "doc_id long, quality int, toxic int")
    got = mix_documents(docs, label_domains(labels), {"good": 0.8, "poor": 0.2}).collect()
    assert len(got) == len(rows) and {r.tokens for r in got if r.doc_id in (70, 71)} == {0}
    assert all((r.rate > 1) == (r.doc_id % 2 == 1) for r in got if r.doc_id is not None and 1 < r.doc_id < 60)
    assert {tuple(r.domains) for r in mix_documents(docs, label_domains(labels.limit(0)), {"good": 1, "poor": 1}).collect()} == {(0.5, 0.5)}
    assert mix_documents(docs.limit(0), label_domains(labels)).collect() == []
