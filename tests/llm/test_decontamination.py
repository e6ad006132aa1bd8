"""Benchmark passages planted in documents, whole and reworded."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from kitledger.llm import decontamination
from kitledger.llm.decontamination import LEAST_COSINE, _places, common_order, find_leaks, leaked_documents
from kitledger.sources.tables import read_table


def test_common_order_equals_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_order(_places(a), len(a), b) == table[-1][-1]


def test_finds_every_exact_passage_and_no_clean_document(spark, sf):
    plain = lambda text: " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "
    items = {r.item_id: plain(r.text) for r in read_table(spark, sf, "benchmark").collect()}
    docs = {r.doc_id: plain(r.text) for r in read_table(spark, sf, "documents").collect()}
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    got = {(r.doc_id, r.item_id) for r in leaked_documents(spark, sf).collect()}
    assert want and got == want


def test_many_passages_take_several_passes(spark, sf, monkeypatch):
    measures = lambda: {(r.doc_id, r.item_id): r.common_share for r in leaked_documents(spark, sf).collect() if r.common_share == 1}
    whole = measures()
    monkeypatch.setattr(decontamination, "ITEMS", 9)
    monkeypatch.setattr(decontamination, "BLOCKS", 3)
    assert whole and measures() == whole


def test_long_text(spark):
    # A made-up text of 400,000 words with one passage near its end.
    words = [f"w{k * k % 9973}" for k in range(400_000)]
    passage = [f"p{k}" for k in range(30)]
    docs = spark.createDataFrame([(1, " ".join(words[:-50] + passage + words[-50:])), (2, " ".join(words))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.common_share) for r in find_leaks(docs, benchmark).collect()] == [(1, 7, 1.0)]


def test_reworded_passages(spark):
    # Made-up sentences of random words stand for documents and benchmark items.
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(3000)]
    draw = lambda n: rng.choices(vocabulary, k=n)
    items = [(k, draw(n)) for k, n in enumerate([12, 25, 40, 58, 150])]
    docs, want = [(k, " ".join(draw(rng.randrange(5, 400)))) for k in range(300)], set()
    for k, words in items:
        for copy, change in enumerate((0.0, 0.1, 0.2)):
            changed = [rng.choice(vocabulary) if rng.random() < change else w for w in words]
            changed.insert(rng.randrange(len(changed)), "extra")
            docs.append((1000 + 10 * k + copy, " ".join(draw(rng.randrange(100)) + changed + draw(50)).upper()))
            want.add((1000 + 10 * k + copy, k))
    docs += [(5000, None), (5001, ""), (5002, "... !"), (None, " ".join(items[1][1])), (1000, "repeated")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(4)
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items] + [(90, None), (91, "?!"), (1, " ".join(items[1][1]))],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()}
    assert got == want | {(None, 1)}
    assert find_leaks(frame.limit(0), benchmark).collect() == [] == find_leaks(frame, benchmark.limit(0)).collect()


def test_finds_what_plain_word_weights_miss(spark):
    """Made-up language: every rare word has a second form that is used in its place and often beside it."""
    rng = random.Random(5)
    common, rare = [f"c{k}" for k in range(60)], [f"r{k}" for k in range(900)]
    topics = [rare[k:k + 9] for k in range(0, 900, 9)]
    talk = lambda words: " ".join(w for word in words for w in (rng.choice([[word, word + "x"], [word], [word + "x"]]) if word[0] == "r" else [word]))
    mixed = lambda words, n: [w for word in words for w in (word, *rng.choices(common, k=n))]
    docs = [(k, talk(mixed(rng.sample(topics[k % 100], 7), 2))) for k in range(3000)]
    items = [(k, mixed(topics[k], 2)) for k in range(12)]
    # The common words stay in order, and all rare ones are exchanged.
    docs += [(10_000 + k, " ".join(word + "x" if word[0] == "r" else word for word in words)) for k, words in items]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    answers = [" ".join(w for w in words if w[0] == "c") for _, words in items]
    benchmark = spark.createDataFrame([(k, " ".join(words), answer) for (k, words), answer in zip(items, answers)], "item_id long, text string, answer string")
    found = {(r.doc_id, r.item_id): r.cosine for r in find_leaks(frame, benchmark).collect()}
    assert {(10_000 + k, k) for k in range(12)} <= set(found)

    held = Counter(word for _, text in docs for word in set(text.split()))
    weigh = lambda words: {w: n * math.log(len(docs) / held[w] + 1) for w, n in Counter(words).items() if held[w]}
    for k, words in items:
        a, b = weigh(words), weigh(dict(docs)[10_000 + k].split())
        plain = sum(a[w] * b.get(w, 0) for w in a) / math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
        assert plain < LEAST_COSINE < found[10_000 + k, k]


def test_latent_space_is_fitted_on_every_related_passage(spark):
    """Made-up topics of 16 words, of which a document has 12 beside random words, in a corpus of 9,000 passages."""
    rng = random.Random(11)
    topics = [[f"t{k}w{j}" for j in range(16)] for k in range(4)]
    texts = [" ".join(rng.sample(topics[k % 4], 12) + rng.sample([f"n{j}" for j in range(300)], 3)) for k in range(9000)]
    texts = sorted({*texts, *(" ".join(t[:9] + t[12:]) for t in topics)})
    items = [" ".join(t[:12]) for t in topics]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4),
                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()

    held = Counter(word for text in texts for word in text.split())
    place = {word: k for k, word in enumerate(held)}

    def rows(passages):
        parts = np.zeros((len(passages), len(place)))
        for part, passage in zip(parts, passages, strict=True):
            for word in passage.split():
                part[place[word]] = math.log((len(texts) + 1) / (held[word] + 1) + 1)
        return parts / np.linalg.norm(parts, axis=1)[:, None]

    corpus, sought = rows(texts), rows(items)
    shared = decontamination.CORPUS_WEIGHT / len(texts) * corpus.T @ corpus + decontamination.ITEM_WEIGHT ** 2 * sought.T @ sought
    space = np.linalg.eigh(shared)[1][:, -len(items):]
    latent = sought @ space
    exact = corpus @ space @ (latent / np.linalg.norm(latent, axis=1)[:, None]).T
    assert {texts.index(" ".join(t[:9] + t[12:])) for t in topics} <= {r.doc_id for r in found}
    assert max(abs(r.cosine - min(exact[r.doc_id, r.item_id], 1)) for r in found) < 1e-3
