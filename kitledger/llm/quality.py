"""Quality scores from document statistics.

Random Fourier features turn the statistics into an approximate Gaussian
kernel, ridge regression on partition-summed normal equations fits the labels,
and isotonic regression on rows left out of that fit turns raw scores into
the share of good documents among those that score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.language_id import is_held_out
from kitledger.llm.tables import keep
from kitledger.llm.text_statistics import STATISTICS, text_statistics
from kitledger.llm.words import text_blocks
from kitledger.sources.tables import read_table

FEATURES = 256
WIDTH = 3.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1.0
TRAINING_ROWS = 60_000  # labelled rows that a fit uses, in expectation
TRAINING_TASKS = 8
THRESHOLD = 0.7
UNTRAINED = 0.5


class QualityModel:
    """A fitted scorer; without labels every score is ``UNTRAINED``."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        rng = np.random.default_rng(17)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.directions = rng.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights: np.ndarray | None = None
        self.steps = (np.array([0.0]), np.array([UNTRAINED]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, scaled / 10, np.ones(len(scaled))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.zeros(len(statistics)) if self.weights is None else self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), *self.steps), 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, count = blocks.pop()
            before = blocks[-1]
            before[0] = (before[0] * before[1] + value * weight) / (before[1] + weight)
            before[1] += weight
            before[2] += count
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, STATISTICS)


def document_statistics(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` with its text column replaced by the text's statistics (binary float64)."""
    others = [c for c in docs.columns if c != text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(0)):
                found = text_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(found)) for c in batch.columns[1:]), pa.array([row.tobytes() for row in found], pa.binary())],
                    names=[*others, "statistics"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others) + ", statistics binary"
    return docs.select(text_column, *others).mapInArrow(run, schema)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled`` (key, statistics, label); a quarter of the rows, by key, serves to calibrate."""
    labelled = labelled.where("label is not null")
    total = labelled.count()
    labelled = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < min(1.0, TRAINING_ROWS / max(total, 1)) * (1 << 20))
    labelled = keep(labelled.select("statistics", F.col("label").cast("double").alias("label"),
                                    (F.crc32(F.col("key").cast("string")) % 4 == 1).alias("calibrates"))
                    .repartition(TRAINING_TASKS), "training")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column(0))
            yield pa.RecordBatch.from_pydict({"n": [len(found)], "sums": [found.sum(axis=0).tobytes()],
                                              "squares": [(found ** 2).sum(axis=0).tobytes()]})

    n, sums, squares = 0, np.zeros(STATISTICS), np.zeros(STATISTICS)
    for part in labelled.select("statistics").mapInArrow(moments, "n long, sums binary, squares binary").toLocalIterator():
        n, sums, squares = n + part["n"], sums + np.frombuffer(part["sums"]), squares + np.frombuffer(part["squares"])
    mean = sums / max(n, 1)
    model = QualityModel(mean, np.sqrt(np.maximum(squares / max(n, 1) - mean ** 2, 0)))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = np.column_stack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()])
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"gram": [total.tobytes()]})

    size = FEATURES + STATISTICS + 2
    gram = np.zeros((size, size))
    for part in labelled.where("not calibrates").select("statistics", "label").mapInArrow(equations, "gram binary").toLocalIterator():
        gram += np.frombuffer(part["gram"]).reshape(size, size)
    if not gram.any():
        return model
    model.weights = np.linalg.solve(gram[:-1, :-1] + RIDGE * np.eye(size - 1), gram[:-1, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column(0)))), batch.column(1)], names=["raw", "label"])

    # Raw scores lie around 0 to 1, so this gives a few hundred groups at any number of rows.
    groups = (labelled.where("calibrates").select("statistics", "label").mapInArrow(raw, "raw double, label double")
              .groupBy(F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)), 2).alias("at"))
              .agg(F.avg("label").alias("share"), F.count("*").alias("n")).orderBy("at").collect())
    if groups:
        model.steps = (np.array([g["at"] for g in groups]),
                       isotonic(np.array([g["share"] for g in groups]), np.array([g["n"] for g in groups], float)))
    else:
        model.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> DataFrame:
    """One row per document: id, held_out, score and predicted.

    A quarter of the documents, chosen by id, is held out and teaches nothing.
    ``score`` is the expected share of label 1 among texts like this one, from
    the whole text and nothing else; ``predicted`` is 1 from ``THRESHOLD`` on.
    Null texts count as empty.  Repeated rows each get a row; repeated or null
    labels count as often as they stand, or not at all.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("key"),
                        is_held_out(id_column, 4, 2).alias("held_out"))
    described = keep(document_statistics(texts, "text"), "statistics")
    marks = labels.select(F.col(id_column).alias("key"), F.col(label_column).alias("label"))
    model = fit_quality(described.where("not held_out").join(marks, "key").select("key", "statistics", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_matrix(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score),
                                              pa.array((score >= THRESHOLD).astype(np.int32))],
                                             names=[id_column, "held_out", "score", "predicted"])

    kind = docs.schema[id_column].dataType.simpleString()
    return described.select("key", "held_out", "statistics").mapInArrow(
        run, f"`{id_column}` {kind}, held_out boolean, score double, predicted int")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the ``documents`` table, learned from ``labels``."""
    return score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
