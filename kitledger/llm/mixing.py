"""Mix documents so that domains reach target shares of all tokens.

Documents belong to domains by degrees: a classifier fitted on a labelled table
predicts how likely each domain is.  Projected-gradient least squares then
finds a non-negative rate for every document (how often it should be read), so
that the tokens expected in each domain meet the targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.membership import rows_with_keys
from kitledger.llm.tables import keep
from kitledger.llm.text_statistics import STATISTICS, text_statistics
from kitledger.llm.words import LETTER_VALUES, hash_words, text_blocks
from kitledger.sources.tables import read_table

#: Domains of the ``labels`` table and the share of all tokens that each should have.
TARGETS = {"good": 0.90, "poor": 0.06, "toxic": 0.04}

WORD_BITS = 16
TELLING_WORDS = 256  # hashed words that tell the domains apart best
TRAINING_ROWS = 20_000  # labelled documents that the classifier is fitted on, in expectation
TRAINING_TASKS = 8
RIDGE = 3.0
ROUNDS = 60
TOLERANCE = 1e-4  # of all tokens


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents; rows without a label are left out."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good")
                         .when(F.col("quality") == 0, "poor").alias("domain")).where("domain is not null and doc_id is not null")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed word, once for every word that a row has; the number of words of each row."""
    hashes, _, bounds = hash_words(data, offsets, LETTER_VALUES)
    count = np.diff(bounds)
    row = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    return (row << np.uint64(WORD_BITS)) | (hashes >> np.uint64(64 - WORD_BITS)), count


class DomainModel:
    """Posteriors from text statistics and telling words; without training every domain is as likely."""

    def __init__(self, domains: list[str]):
        self.domains = domains
        self.place = np.full(1 << WORD_BITS, -1, np.int32)
        self.mean, self.deviation = np.zeros(STATISTICS), np.ones(STATISTICS)
        self.weights: np.ndarray | None = None

    def features(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, features) and the number of words of each row."""
        cells, count = _words(data, offsets)
        place = self.place[(cells & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)]
        told = place >= 0
        found = np.zeros((len(count), TELLING_WORDS))
        found[(cells[told] >> np.uint64(WORD_BITS)).astype(np.int64), place[told]] = 1
        form = np.clip((text_statistics(data, offsets) - self.mean) / self.deviation, -6, 6)
        return np.column_stack([found, form, form ** 2 / 6, np.ones(len(count))]), count

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full((len(features), len(self.domains)), 1 / len(self.domains))
        likely = np.clip(features @ self.weights, 1e-3, 1)
        return likely / likely.sum(axis=1, keepdims=True)


def _collected(rows: DataFrame, function, size: int) -> np.ndarray:
    """Sum of the float64 tables that ``function`` makes from batches, one table a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(0)):
                total += function(data, offsets, batch.column(1).slice(first, len(offsets) - 1).to_numpy()).reshape(-1)
        yield pa.RecordBatch.from_pydict({"table": [total.tobytes()]})

    result = np.zeros(size)
    for part in rows.mapInArrow(run, "table binary").toLocalIterator():
        result += np.frombuffer(part["table"])
    return result


def fit_domains(docs: DataFrame, domains_of: DataFrame, domains: list[str]) -> DomainModel:
    """Fit on ``docs`` (doc_id, text) with the domain that ``domains_of`` (doc_id, domain) gives them."""
    model, k = DomainModel(domains), len(domains)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    domains_of = domains_of.select("doc_id", number.alias("domain")).where("domain >= 0")
    share = min(1.0, TRAINING_ROWS / max(domains_of.count(), 1))
    drawn = keep(domains_of.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)), "drawn")
    texts = keep(rows_with_keys(docs, drawn, "doc_id").join(drawn, "doc_id").select("text", "domain")
                 .repartition(TRAINING_TASKS), "training")

    def presence(data: np.ndarray, offsets: np.ndarray, domain: np.ndarray) -> np.ndarray:
        cells = np.unique(_words(data, offsets)[0])
        of = domain[(cells >> np.uint64(WORD_BITS)).astype(np.int64)].astype(np.int64)
        table = np.bincount((of << WORD_BITS) + (cells & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64),
                            minlength=k << WORD_BITS).reshape(k, -1).astype(float)
        table[:, 0] = np.bincount(domain, minlength=k)  # the first cell holds the number of documents
        return table

    seen = _collected(texts, presence, k << WORD_BITS).reshape(k, -1)
    documents = seen[:, :1].copy()
    seen[:, 0] = 0
    if documents.sum() == 0:
        return model
    expected = documents * seen.sum(axis=0) / documents.sum()
    surprise = ((seen - expected) ** 2 / np.maximum(expected, 1)).sum(axis=0)
    best = np.argsort(-surprise, kind="stable")[:TELLING_WORDS]
    model.place[best] = np.arange(len(best))

    def moments(data: np.ndarray, offsets: np.ndarray, domain: np.ndarray) -> np.ndarray:
        found = text_statistics(data, offsets)
        return np.stack([found.sum(axis=0), (found ** 2).sum(axis=0)])

    first, second = _collected(texts, moments, 2 * STATISTICS).reshape(2, -1) / documents.sum()
    model.mean, model.deviation = first, np.sqrt(np.maximum(second - first ** 2, 1e-12))
    size = TELLING_WORDS + 2 * STATISTICS + 1

    def equations(data: np.ndarray, offsets: np.ndarray, domain: np.ndarray) -> np.ndarray:
        features, _ = model.features(data, offsets)
        return features.T @ np.column_stack([features, np.eye(k)[domain]])

    system = _collected(texts, equations, size * (size + k)).reshape(size, -1)
    ridge = RIDGE * np.eye(size)
    ridge[-1, -1] = 1e-6
    model.weights = np.linalg.solve(system[:, :size] + ridge, system[:, size:])
    return model


def with_posteriors(docs: DataFrame, model: DomainModel, id_column: str = "doc_id") -> DataFrame:
    """(id, tokens, domains array<double>) of ``docs`` (id, text); tokens are words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                features, count = model.features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(count)), pa.array(count, pa.int64()),
                     pa.array(list(model.posteriors(features)), pa.list_(pa.float64()))], names=[id_column, "tokens", "domains"])

    return docs.select(id_column, "text").mapInArrow(
        run, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, tokens long, domains array<double>")


def _rates(domains: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every document starts at rate 1 and follows the same steps, never below 0; the last two rates of each.

    A step is the share of the last change that is repeated, then a change for each domain.
    """
    before = rate = np.ones(len(domains))
    for step in steps:
        before, rate = rate, np.maximum(rate + step[0] * (rate - before) + domains @ step[1:], 0)
    return rate, before


def _domain_matrix(column: pa.Array, k: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, k)


def fit_rates(posteriors: DataFrame, shares: np.ndarray) -> np.ndarray:
    """Steps of projected gradient descent with momentum that bring expected domain tokens to ``shares`` of all tokens.

    Steps are scaled by the domains' overlap, so they need no rate of their
    own.  A step is one small vector; tasks repeat all steps on their rows
    and return the domains' sums, so nothing is kept per document.
    """
    k = len(shares)

    def sums(steps: np.ndarray) -> np.ndarray:
        """Domain tokens at the last rates and those before, then the domains' overlap."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k + 2, k))
            for batch in batches:
                domains, tokens = _domain_matrix(batch.column(1), k), batch.column(0).to_numpy()
                weighted = domains * tokens[:, None]
                total += np.vstack([*_rates(domains, steps), domains.T]) @ weighted
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(k * (k + 2)), pa.int32()), "value": total.reshape(-1)})
        rows = (posteriors.select("tokens", "domains").mapInArrow(run, "at int, value double")
                .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
        return np.array([r["value"] for r in rows] or [0.0] * (k * (k + 2))).reshape(k + 2, k)

    steps, run_length = np.zeros((0, k + 1)), 0
    reached, before, *overlap = sums(steps)
    target = shares / shares.sum() * reached.sum()
    scale = np.linalg.pinv(np.array(overlap), rcond=1e-9)
    error = lambda at: (target - at) @ scale @ (target - at)
    while len(steps) < ROUNDS and np.abs(target - reached).max() > TOLERANCE * target.sum():
        run_length = run_length + 1 if error(reached) <= error(before) else 0
        carried = run_length / (run_length + 3)
        step = scale @ (target - reached - carried * (reached - before))
        if np.abs(step).max() < 1e-7:
            break  # the nearest mix that these documents allow
        steps = np.vstack([steps, [carried, *step]])
        reached, before, *_ = sums(steps)
    return steps


def mix_documents(docs: DataFrame, domains_of: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """One row per document: doc_id, tokens, domains, rate and copies.

    ``domains`` holds the likelihood of each domain in the order of
    ``targets``.  ``copies`` is the rate rounded up or down by a hash of the
    id, so that it equals the rate on average.  All tokens together stay as
    many as they are.  Targets that the documents cannot meet are met as
    nearly as possible.  Null and empty texts have no tokens and take the rate
    of their likelihoods; repeated rows each get a row.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    model = fit_domains(texts, domains_of, list(targets))
    posteriors = keep(with_posteriors(texts, model), "posteriors")
    steps = fit_rates(posteriors, np.array(list(targets.values()), float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate, _ = _rates(_domain_matrix(batch.column(2), len(targets)), steps)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], names=["doc_id", "tokens", "domains", "rate"])

    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return (posteriors.mapInArrow(run, posteriors.select("*", F.lit(0.0).alias("rate")).schema)
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Rates for the ``documents`` table, with domains learned from ``labels``."""
    return mix_documents(read_table(spark, base, "documents"), label_domains(read_table(spark, base, "labels")))
