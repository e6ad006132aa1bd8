"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitledger.session import scratch_path


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage and survives lost executors: every file is complete
    and can be read from anywhere, and consumers read only their columns.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


# A key with more rows than this is joined by broadcast.  There is at most one such key for so many rows.
MANY_ROWS = 100_000


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], count: str) -> DataFrame:
    """Inner join with a table that has one row per key and, in ``count``, how many of ``rows`` have it.

    Rows of very common keys stay where they are, and the rest is shuffled, so
    no task gets all rows of a common key.  ``rows`` should be a stored table,
    since it is read twice.
    """
    many = F.col(count) > MANY_ROWS
    common = keys.filter(many)
    rare = rows.join(F.broadcast(common.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(common), on).unionByName(rare.join(keys.filter(~many), on))
