"""Repeated passages against a search of all windows, one by one."""

import random
import re

from kitledger.llm import repeated_passages as ops
from kitledger.llm import tables


def _by_search(docs, window=20):
    seen, result = set(), {}
    for number, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = set()
        for start in range(len(words) - window + 1):
            phrase = tuple(words[start:start + window])
            if phrase in seen:
                removed.update(range(start, start + window))
            seen.add(phrase)
        result[number] = (len(words), len(removed), " ".join(word for at, word in enumerate(words) if at not in removed))
    return result


def _texts(rng):
    """Made-up texts: shared passages of many lengths, cut at odd places, joined by white space of all kinds."""
    word = lambda: rng.choice(["a", "A", "é", " b", "word", "Word"]) + str(rng.randrange(300))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 35, 60, 200)]
    few = [[rng.choice("ab") for _ in range(80)], ["x"] * 70]
    docs = []
    for number in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(passages + few)
            first = rng.randrange(len(source))
            words += rng.choice([source, source[first:], source[:first], [word() for _ in range(rng.randrange(60))]])
        docs.append((number * 7, rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\t\n", "\x0b ", "  "]) for w in words)))
    return docs + [(3, None), (4, ""), (5, " \n"), (None, docs[5][1] + " " + " ".join(passages[4]))]


def _result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in df.collect()}


def test_passages_equal_a_search_of_all_windows(spark, monkeypatch):
    docs = _texts(random.Random(4))
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, anchor string, start int").repartition(5)
    want = _by_search(docs)
    assert _result(ops.remove_repeated_passages(table)) == want and sum(w[1] > 0 for w in want.values()) > 50
    monkeypatch.setattr(tables, "MANY_ROWS", 3)  # common passages take the other way to join
    assert _result(ops.remove_repeated_passages(table)) == want


def test_long_text_and_repeated_rows(spark):
    rng = random.Random(6)
    words = [str(rng.randrange(10 ** 6)) for _ in range(300_000)]
    long = " ".join(words + words[1000:1500])
    docs = [(1, long), (2, " ".join(words[5:30])), (2, " ".join(words[5:30])), (9, "one"), (9, "two")]
    rows = ops.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in rows) == [(1, 300_500, 500), (2, 25, 25), (2, 25, 25), (9, 1, 0), (9, 1, 0)]
    assert {r.kept for r in rows if r.doc_id == 1} == {" ".join(words)}


def test_no_documents(spark):
    got = ops.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string"))
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept"] and got.isEmpty()
