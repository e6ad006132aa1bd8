"""Token alignment against a walk over every byte, with both tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kitledger.llm import token_alignment as ops

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def encoders():
    a = Tokenizer.from_file(os.path.join(FOLDER, ops.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, ops.PIECE_MODEL))


def _walk(text, encoders):
    """Groups of a text, each a list of A ids and one of B ids, found token by token."""
    if not text:
        return []
    a, b = encoders
    byte_of = ops.printable_bytes()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(parts_a) == b"".join(parts_b) == b" " + text.encode():
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    parts_a, parts_b = list(zip(ids_a, parts_a)), list(zip(ids_b, parts_b))
    while parts_a or parts_b:
        if at_a <= at_b:
            number, part = parts_a.pop(0)
            left.append(number)
            at_a += len(part)
        else:
            number, part = parts_b.pop(0)
            right.append(number)
            at_b += len(part)
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def _by_walk(docs, encoders):
    groups = {number: _walk(text, encoders) for number, text in docs}
    links = {number: Counter((a, b) for left, right in found for a in left for b in right) for number, found in groups.items()}
    held = Counter(pair for found in links.values() for pair in found)
    best = {}
    for (a, _), count in held.items():
        best[a] = max(count, best.get(a, 0))
    digest = lambda found: hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found).encode()).hexdigest() if found else ""
    return {number: (sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), sum(links[number].values()),
                     sum(n for pair, n in links[number].items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in links[number].items()),
                     digest(found)) for number, found in groups.items()}


def test_alignment_equals_a_walk(spark, encoders, monkeypatch):
    rng = random.Random(2)
    words = ["the", " of", "\n", "  ", "Über", "naïve", "日本語", "<s>", "<|endoftext|>", "1234567", "!!!", "▁", "é", "don't", "\x00", "aaaaaaaaaaaa"]
    docs = [(k, "".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 60)))) for k in range(150)]
    docs += [(500, None), (501, ""), (502, " "), (503, "the of " * 4000), (504, "x" * 3000)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, row int, pairs string").repartition(3)
    want = _by_walk(docs, encoders)
    aligned = ops.keep(ops.aligned_documents(table), "aligned")
    counts = ops.pair_counts(aligned, encoders[1].vocab_size())
    for at_once in (ops.PAIRS_AT_ONCE, 100):
        rows = ops.with_pair_counts(aligned, counts, at_once).collect()
        got = {r.id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}
        assert got == want and len(rows) == len(docs)
    assert sum(w[0] > 0 for w in want.values()) > 20 and want[500] == (0, 0, 0, 0, 0, 0, "")


def test_same_ids_as_the_vocabularys_own_library(spark, sf, encoders):
    files = [open(os.path.join(FOLDER, name), "rb").read() for name in (ops.BYTE_VOCABULARY, ops.PIECE_MODEL)]
    tokenizers = ops.Tokenizers(*files)
    texts = [r.text for r in spark.read.parquet(f"{sf}/documents.parquet").select("text").limit(300).collect() if r.text]
    assert all(tokenizers.encode(t)[0].tolist() == encoders[0].encode(" " + t, add_special_tokens=False).ids for t in texts)


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_find_all_common_ends(piece):
    rng = np.random.default_rng(piece)
    for _ in range(50):
        a, b = (np.unique(rng.integers(1, 60, rng.integers(1, 40))) for _ in range(2))
        a, b = np.append(a, 60), np.append(b, 60)
        cuts_a, cuts_b = ops.common_cuts(a, b, piece)
        assert cuts_a[0] == cuts_b[0] == 0
        assert a[cuts_a[1:] - 1].tolist() == b[cuts_b[1:] - 1].tolist() == np.intersect1d(a, b).tolist()
        edges = ops.merge_path(a, b, piece)
        assert edges[0] == (0, 0) and edges[-1] == (len(a), len(b)) and all(i + j - k * piece in (0, 1) for k, (i, j) in enumerate(edges[:-1]))


def test_links_of_large_groups(monkeypatch):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 5, 60), rng.integers(0, 7, 50)
    cuts_a, cuts_b, owner = np.array([0, 3, 40, 41, 60]), np.array([0, 1, 30, 49, 50]), np.array([0, 0, 1, 1])
    want = Counter(int(owner[g] * 35 + x * 7 + y) for g in range(4) for x in a[cuts_a[g]:cuts_a[g + 1]] for y in b[cuts_b[g]:cuts_b[g + 1]])
    for most in (1 << 22, 20, 5):
        monkeypatch.setattr(ops, "MOST_LINKS", most)
        keys, times = ops.linked_pairs(a * 7, b, cuts_a, cuts_b, owner, 35)
        assert dict(zip(keys.tolist(), times.tolist())) == want and sorted(keys) == keys.tolist()


def test_no_documents(spark):
    aligned = ops.keep(ops.aligned_documents(spark.createDataFrame([], "doc_id long, text string")), "aligned")
    assert ops.with_pair_counts(aligned, ops.pair_counts(aligned, 32000)).isEmpty()
