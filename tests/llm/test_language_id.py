"""Language identification: held-out accuracy, codes and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from kitledger.llm.language_id import codewords, document_languages, identify_languages, prepared, trigram_counts
from kitledger.llm.words import text_blocks
from kitledger.sources.tables import read_table


def test_held_out_accuracy(spark, sf):
    truth = {r.doc_id: r.lang for r in read_table(spark, sf, "documents").select("doc_id", "lang").collect()}
    got = document_languages(spark, sf).collect()
    assert len(got) == len(truth)
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got) and sum(r.ambiguous for r in got) < 0.01 * len(got)


def test_codewords_are_far_apart():
    for languages in (2, 4, 5, 9, 40):
        code = codewords(languages)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= (code.shape[1] + 1) // 2 if languages <= 5 else min(apart) >= code.shape[1] / 5


def test_trigrams_stay_within_rows():
    texts = pa.array(["ab", None, "", "x", "ab", "Ab c"])
    (_, data, offsets), = text_blocks(prepared(texts))
    counts = trigram_counts(data, offsets)
    assert counts.sum(axis=1).tolist() == [2, 0, 0, 1, 2, 3] and np.array_equal(counts[0], counts[4])


def test_odd_rows(spark):
    rows = [(k, f"the cat and the dog {k}", "en", 1.0) for k in range(40)] + [(100 + k, f"der hund und die katze {k}", "de", 1.0) for k in range(40)]
    rows += [(200, None, "en", 0.0), (201, "12 %% \n", "de", 0.0), (None, "the dog", None, 0.0), (202, "the dog " * 9000, None, 0.0), (202, "die katze", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = identify_languages(docs).collect()
    assert len(got) == len(rows)
    found = {(r.doc_id, r.lang_pred) for r in got}
    assert {(200, "und"), (201, "und"), (None, "en"), (202, "en"), (202, "de"), (3, "en"), (103, "de")} <= found
    unlabelled = identify_languages(docs.withColumn("lang", docs.lang.substr(1, 0)).replace("", None, "lang")).collect()
    assert {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)}
    assert identify_languages(docs.limit(0)).collect() == []
