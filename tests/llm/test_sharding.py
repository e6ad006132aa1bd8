"""Jump consistent hashing: stability, balance and gapless slots."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from kitledger.llm.sharding import jump_hash, shard_documents, sharded_documents


def plain_jump(key: int, shards: int) -> int:
    found, jump = -1, 0
    while jump < shards:
        found = jump
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        jump = int((found + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return found


def test_equals_one_key_at_a_time():
    keys = np.random.default_rng(3).integers(0, 1 << 64, 3000, dtype=np.uint64)
    for shards in (1, 2, 40, 1000):
        assert jump_hash(keys, shards).tolist() == [plain_jump(int(k), shards) for k in keys]


def test_appended_shard_only_takes_rows(spark, sf):
    rows = sharded_documents(spark, sf).collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 0
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert moved and all(r.grown_shard == 40 for r in moved) and len(moved) < len(rows) / 15
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    rows = [(1, "é", 3), (1, "é", 3), (None, None, 1), (None, "", 1), (2, None, 1)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, slot int"), shards=1).collect()
    assert sorted(r.slot for r in got) == [0, 1, 2, 3, 4] and {r.shard for r in got} == {0}
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(1, 18, zlib.crc32("é".encode())), (None, 16, 0), (2, 16, 0)}
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
