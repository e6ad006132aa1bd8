"""Shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone, so
there is no table of hash ranges to keep.  When shards are appended, a row
either stays or moves into a new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kitledger.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16
# Rows of a shard are numbered in this many parts, so a shard is never sorted by one task.
SLOT_PARTS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of every unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    found = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        found[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (np.float64(1 << 31) / ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64))
        jump[moving] = np.minimum((found[moving] + 1) * step, 2.0 ** 62).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return found


def with_shards(rows: DataFrame, key: str, counts: dict[str, int]) -> DataFrame:
    """Add one int column per entry of ``counts``, holding the shard of ``key`` among so many shards.

    Keys are hashed first, so neighbouring ids spread; a null key counts as a
    key of its own.
    """
    fields = [*rows.schema.fields, *(T.StructField(name, T.IntegerType()) for name in counts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64)
            added = [pa.array(jump_hash(keys, n), pa.int32()) for n in counts.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=[f.name for f in fields])

    return rows.select("*", F.xxhash64(F.col(key)).alias("__key")).mapInArrow(run, T.StructType(fields))


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard's rows are split by a hash of ``order``; each part is numbered by
    itself and starts where the parts before it end.
    """
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(SLOT_PARTS)).cast("int"))
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "__part").agg(F.count("*").alias("__rows"))
              .withColumn("__start", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows"))
    within = Window.partitionBy(shard, "__part").orderBy(*order)
    return (rows.withColumn("__row", F.row_number().over(within)).join(starts, [shard, "__part"])
            .withColumn(slot, F.col("__start") + F.col("__row") - 1).drop("__part", "__row", "__start"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the UTF-8 bytes of the text (null: none) plus ``ROW_BYTES``,
    ``text_crc32`` the checksum of those bytes, and ``grown_shard`` the shard
    with one shard more.  Repeated rows share a shard and get slots of their
    own; rows without an id share a shard.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = with_shards(rows, id_column, {"shard": shards, "grown_shard": shards + 1})
    return with_slots(placed, "shard", [id_column, "text_crc32", "size"]).select(
        id_column, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table dealt out to shards."""
    return shard_documents(read_table(spark, base, "documents"))
