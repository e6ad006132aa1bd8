"""Sum large count tables over all tasks of a Spark job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1024
SUM_TASKS = 32


def table_sums(rows: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], size: int,
               kind: type[np.number] = np.int64, tasks: int = SUM_TASKS) -> np.ndarray:
    """Let ``add`` count every batch of ``rows`` into a table of ``size`` numbers, and sum the tables.

    A task keeps one table and sends it in slices; each slice is summed as its
    parts arrive, so no task or driver ever holds more than one table.  The
    slices are summed in ``tasks`` tasks; each costs a Spark job.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, kind)
        for batch in batches:
            add(batch, table)
        slices = table.reshape(-1, SLICE)
        for at in np.array_split(np.flatnonzero(slices.any(axis=1)), max(1, size // SLICE // 256)):
            yield pa.RecordBatch.from_pydict({"slice": pa.array(at, pa.int32()),
                                              "counts": pa.array([slices[k].tobytes() for k in at], pa.binary())})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, kind)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(sums), pa.int32()),
                                          "counts": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    schema = "slice int, counts binary"
    result = np.zeros((size // SLICE, SLICE), kind)
    for part in rows.mapInArrow(count, schema).repartition(tasks, "slice").mapInArrow(total, schema).toLocalIterator():
        result[part["slice"]] = np.frombuffer(part["counts"], kind)
    return result.reshape(-1)
