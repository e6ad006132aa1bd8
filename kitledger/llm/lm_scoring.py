"""Cross-entropy difference between two language models.

A target model is counted on documents labelled good and a background model on
all documents.  Both are models of byte 5-grams over one vocabulary with the
same smoothing, and the background's counts are scaled to the target's size,
so a document's mean difference in loss per symbol tells how much more it
resembles the target than the corpus at large.  The documents are halved, and
each half is scored by models of the other one: no document meets its own
counts, which would only tell that it belongs to the target.  Every 5-gram of
the corpus has its own row in a table, so the models grow with the text they
are made from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitledger.llm.membership import rows_with_keys
from kitledger.llm.tables import keep
from kitledger.llm.words import text_blocks
from kitledger.sources.tables import read_table

ORDER = 5
MODELS = ["target_0", "target_1", "background_0", "background_1"]  # one of each half
SYMBOLS = 256
SMOOTHING = 50.0
GROUP_BYTES = 1 << 24  # text that looks up its 5-grams together
ROW_BYTES = 64  # what a row counts for besides its text
HELD = 64  # lists of counts that a task merges at once


def text_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per byte, the 5-gram that ends with it: the byte itself lowest, earlier ones above; rows begin after spaces."""
    grams = data.astype(np.int64)
    starts = offsets[:-1]
    for back in range(1, ORDER):
        before = np.full(len(data), ord(" "), np.int64)
        before[back:] = data[:-back]
        for inside in range(back):  # nothing is read from the row before
            at = starts + inside
            before[at[at < offsets[1:]]] = ord(" ")
        grams |= before << (8 * back)
    return grams


def half(id_column: Column, text: Column) -> Column:
    """The half, 0 or 1, that a document belongs to: by its id, or by its text without one."""
    return F.pmod(F.xxhash64(F.coalesce(id_column.cast("string"), text)), F.lit(2)).cast("int")


def with_groups(texts: DataFrame) -> DataFrame:
    """Number rows of (id, text, half) by groups of about ``GROUP_BYTES``; a group's lowest bit is its half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId() << 32, [0, 0]
        for whole in batches:
            for side in (0, 1):
                batch = whole.filter(pc.equal(whole.column(2), side))
                if batch.num_rows:
                    ends = seen[side] + np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES)
                    seen[side] = int(ends[-1])
                    yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(task + ends // GROUP_BYTES * 2 + side)], names=["id", "text", "group"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, text string, group long")


def count_grams(texts: DataFrame) -> DataFrame:
    """The 5-grams of each group with their counts; a group may come in several parts."""
    def merged(group: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        first = np.flatnonzero(np.diff(grams, prepend=-1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(first), group)), pa.array(grams[first]), pa.array(np.add.reduceat(counts[order], first))],
            names=["group", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], -1
        for batch in batches:
            groups = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(groups)], strict=False):
                if held and groups[start] != current:
                    yield merged(current, held)
                    held = []
                current = int(groups[start])
                for _, data, offsets in text_blocks(batch.column(1).slice(start, end - start)):
                    if len(data):
                        held.append(np.unique(text_grams(data, offsets), return_counts=True))
                    if len(held) == HELD:
                        yield merged(current, held)
                        held = []
        if held:
            yield merged(current, held)

    return texts.select("group", "text").mapInArrow(run, "group long, gram long, n long")


def gram_losses(counts: DataFrame) -> DataFrame:
    """-log p(last symbol | earlier ones) in every model for each row of (gram, *MODELS).

    Shorter contexts smooth longer ones, down to equally likely symbols, so a
    5-gram that the target lacks gets what its shorter ends are worth there.
    """
    models, shorter = MODELS, None
    for length in range(1, ORDER + 1):
        grams = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("gram")).agg(
            *[F.sum(m).alias(m) for m in models]) if length < ORDER else counts
        context = Window.partitionBy(F.shiftright("gram", 8))  # at most one row per symbol
        grams = grams.select("*", *[F.sum(m).over(context).alias(f"{m}_all") for m in models])
        if shorter is None:
            grams = grams.select("*", *[F.lit(1 / SYMBOLS).alias(f"{m}_less") for m in models])
        else:
            end = F.col("gram").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))
            grams = grams.withColumn("end", end).join(shorter, "end")
        likely = {m: (F.col(m) + SMOOTHING * F.col(f"{m}_less")) / (F.col(f"{m}_all") + SMOOTHING) for m in models}
        shorter = grams.select(F.col("gram").alias("end"), *[p.alias(f"{m}_less") for m, p in likely.items()])
    return shorter.select(F.col("end").alias("gram"), *[(-F.log(f"{m}_less")).cast("float").alias(m) for m in models])


def score_by_models(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, symbols, target_loss, background_loss and score.

    ``target`` holds the ids whose texts make the target models; all texts make
    the background models.  A document is scored by models of the other half
    of the documents (``half``).  ``score`` is background minus target loss per
    symbol (UTF-8 byte): higher is more like the target.  Null and empty texts
    have no symbols and null losses and score.  Repeated rows each get a row
    and count each time; target ids count once, and ids without a document not
    at all.  A half without target text, or without any, gives a model in which all symbols
    are equally likely.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = keep(with_groups(rows.withColumn("half", half(F.col("id"), F.col("text")))), "texts")
    wanted = keep(target.select(F.col(id_column).alias("id")).where("id is not null").distinct(), "target")
    chosen = rows_with_keys(texts, wanted, "id").join(wanted.hint("merge"), "id", "left_semi")
    found = keep(count_grams(texts), "grams")
    like = count_grams(chosen.select((F.col("group") % 2).alias("group"), "text"))
    split = lambda part, name: part.select("gram", *[F.when(F.col("group") % 2 == side, F.col("n")).otherwise(0).alias(f"{name}_{side}") for side in (0, 1)])
    counts = keep(split(found, "background").unionByName(split(like, "target"), allowMissingColumns=True)
                  .groupBy("gram").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MODELS]), "counts")
    sizes = counts.agg(*[F.sum(m).alias(m) for m in MODELS]).first()
    scale = {f"background_{side}": (sizes[f"target_{side}"] or 0) / max(sizes[f"background_{side}"] or 0, 1) or 1.0 for side in (0, 1)}
    matched = counts.select("gram", *[F.col(m) * scale.get(m, 1.0) for m in MODELS]).toDF("gram", *MODELS)
    other = lambda name: F.when(F.col("group") % 2 == 0, F.col(f"{name}_1")).otherwise(F.col(f"{name}_0")).alias(name)
    losses = found.select("group", "gram").join(gram_losses(matched), "gram").select("group", "gram", other("target"), other("background"))

    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        grams = known["gram"].to_numpy()
        order = np.argsort(grams)
        grams, models = grams[order], np.stack([known["target"].to_numpy(), known["background"].to_numpy()], axis=1)[order]
        sums, lengths = [np.zeros((0, 2))], [np.zeros(0, np.int64)]
        for _, data, offsets in text_blocks(rows["text"]):
            length = np.diff(offsets)
            total = np.zeros((len(length), 2))
            if len(data):
                filled = np.flatnonzero(length)
                total[filled] = np.add.reduceat(models[np.searchsorted(grams, text_grams(data, offsets))], offsets[filled],
                                                axis=0, dtype=np.float64)
            sums.append(total)
            lengths.append(length)
        length = np.concatenate(lengths)
        mean, empty = np.concatenate(sums) / np.maximum(length, 1)[:, None], length == 0
        return pa.Table.from_arrays(
            [rows["id"], pa.array(length, pa.int64()), pa.array(mean[:, 0], mask=empty), pa.array(mean[:, 1], mask=empty),
             pa.array(mean[:, 1] - mean[:, 0], mask=empty)],
            names=[id_column, "symbols", "target_loss", "background_loss", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    # One task per group or few: what a task holds does not grow with the corpus.
    tasks = max(texts.select("group").distinct().count(), 1)
    return texts.repartition(tasks, "group").groupBy("group").cogroup(losses.repartition(tasks, "group").groupBy("group")).applyInArrow(
        run, f"`{id_column}` {kind}, symbols long, target_loss double, background_loss double, score double")


def model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score the ``documents`` table; documents labelled good and not toxic are the target."""
    good = read_table(spark, base, "labels").where("quality = 1 and toxic = 0")
    return score_by_models(read_table(spark, base, "documents"), good)
