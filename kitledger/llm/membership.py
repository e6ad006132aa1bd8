"""Thin out a large table to the rows whose key is probably in a set, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BITS = 8 * 4096  # what one value of bitmap_construct_agg holds
BITS_A_KEY = 16
MOST_BITS = 1 << 29


def key_bitmap(keys: DataFrame, hashed: Column) -> tuple[Broadcast, int]:
    """A bitmap of hashed keys that every task gets, and its number of bits.

    It has 16 bits or more a key, so at most one other key in 16 passes.  From
    33 million keys on it stays at 64 MB, and more of the others pass.
    ``keys`` is read twice.
    """
    size = min(max(PART_BITS, 1 << (keys.count() * BITS_A_KEY).bit_length()), MOST_BITS)
    bit = F.pmod(hashed, F.lit(size))
    parts = (keys.select(F.floor(bit / PART_BITS).cast("int").alias("part"), (bit % PART_BITS).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros((size // PART_BITS, PART_BITS // 8), np.uint8)
    for part in parts.toLocalIterator():
        bitmap[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap.reshape(-1)), size


def in_bitmap(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each of the bits ``at`` is set."""
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is in ``keys``, and a few others.

    No wanted row is lost; others pass with the share of bits that are set, so
    a join on the key has to follow.
    """
    shared, size = key_bitmap(keys, F.xxhash64(key))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = in_bitmap(shared.value, batch.column(batch.num_columns - 1).to_numpy())
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(found))

    return rows.select("*", F.pmod(F.xxhash64(key), F.lit(size)).alias("__bit")).mapInArrow(run, rows.schema)
