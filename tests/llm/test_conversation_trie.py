"""The conversation trie against a version that builds every conversation."""

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from kitledger.llm import conversation_trie as ops


def _built(turns, base_of, head_of):
    """Rebuild each conversation in full, collect every prefix, and walk the trie from its leaves up."""
    convs = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {conv: [row[2:] for row in sorted(rows)] for conv, rows in convs.items()}
    members, ends = {}, {}
    for conv, own in convs.items():
        rebuilt = tuple(convs.get(base_of(conv), [])[:head_of(conv)] + own[head_of(conv):])
        ends.setdefault(rebuilt, []).append(conv)
        for depth in range(len(rebuilt) + 1):
            members.setdefault(rebuilt[:depth], []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in below)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node], saved[node],
                   hashlib.sha256(ids.encode()).hexdigest()))
    return found


SCHEMA = "conv_id long, turn long, role string, text string"


def _tree(trie):
    nodes = trie.nodes.join(ops.id_digests(trie.ends, ops.NODE, "conv_id"), ops.NODE, "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    rows = nodes.select(*columns, F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest()))).collect()
    assert len(set(rows)) == len(rows)
    return set(map(tuple, rows))


def test_trie_equals_built_conversations(spark):
    rng = random.Random(8)
    words = ["", "yes", "yes  no\t", " é", None]  # made-up turns; few texts, so that many prefixes are shared
    turns = [(rng.choice([c, c, c, -c]), rng.choice([None, *range(6)]), rng.choice(["user", "bot", None]), rng.choice(words)) for c in range(60)
             for _ in range(rng.randrange(1, 8))]
    turns += turns[:9] + [(None, 1, "user", "lost")] + [(1000, place, "user", str(place % 3)) for place in range(50)] + [(1001, place, "user", str(place % 3)) for place in range(48)]
    base = lambda c: c - (c % 5 if c >= 0 else -(-c % 5))  # the remainder keeps the sign, as in SQL
    head = lambda c: zlib.crc32(str(c).encode()) % 9
    table = spark.createDataFrame(turns, SCHEMA).withColumns({"depth": F.lit("x"), "place": F.lit(1), "n_words": F.lit(None)})
    trie = ops.prefix_trie(table, F.col("conv_id") - F.col("conv_id") % 5, F.crc32(F.col("conv_id").cast("string")) % 9, block=4)
    assert _tree(trie) == _built(turns, base, head)
    # The stored turn that a node refers to is the one it ends with.
    node = trie.nodes.filter("conv_id = 1000 and depth = 40").first()
    assert (node.source_conv_id, node.source_place) == (1000, 40)


def test_empty_and_turnless(spark):
    whole = lambda rows, head: _tree(ops.prefix_trie(spark.createDataFrame(rows, SCHEMA), F.col("conv_id") + 100, F.lit(head)))
    assert whole([], 1) == set()
    # Their base is absent and the head takes all turns, so both are rebuilt without any.
    assert whole([(1, 0, "user", "a b"), (2, 0, "user", "c")], 3) == {(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,2").hexdigest())}


def test_ids_pass_through_one_hash_in_order(spark):
    ends = spark.range(0, 30_000, 3).select((F.col("id") - 5000).alias("conv_id"), (F.col("id") % 2).alias("k")).repartition(7)
    got = {r.k: r.ends_sha256 for r in ops.id_digests(ends, ["k"], "conv_id").collect()}
    want = {k: hashlib.sha256(",".join(str(i - 5000) for i in range(0, 30_000, 3) if i % 2 == k).encode()).hexdigest() for k in (0, 1)}
    assert got == want


def test_mixed_fingerprints_are_noticed(spark, monkeypatch):
    turns = [(c, t, "user", f"{c} {t}") for c in range(3) for t in range(3)]
    seeds, real = [], ops.np.random.default_rng

    class Fixed:
        def integers(self, low, high, size):
            return [0] * size  # bases of 0 make all fingerprints equal

    def rng(seed):
        seeds.append(seed)
        return Fixed() if seed == 1 else real(seed)

    monkeypatch.setattr(ops.np.random, "default_rng", rng)
    trie = ops.prefix_trie(spark.createDataFrame(turns, SCHEMA), F.col("conv_id"), F.lit(0))
    assert trie.nodes.count() == 10 and seeds == [1, 2]
