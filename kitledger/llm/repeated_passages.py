"""Remove passages that already stand earlier in the corpus.

Every text is factored against the whole corpus before it, as in a relative
Lempel-Ziv parse: a factor copies words from a reference, and factors of
``WINDOW`` words or more are duplicates.  The reference is indexed in small
blocks that the words themselves mark out.  Each window of words is known by
its anchor, the word group in it with the least hash, and neighbouring windows
with one anchor form a block of up to 2 * WINDOW words.  Equal passages give
equal blocks inside, so whole blocks are copied factors; at the ends of a
passage, where blocks differ around an equal anchor, the windows themselves
are compared.  Text without a repeated anchor drops out after the first pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.membership import in_bitmap, key_bitmap
from kitledger.llm.tables import join_counted, keep
from kitledger.llm.words import BYTE_VALUES, hash_words, mix, text_blocks
from kitledger.sources.tables import read_table

WINDOW = 20
ANCHOR_WORDS = 8
PLACE = ["doc", "variant", "start"]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _exact_values() -> np.ndarray:
    """Byte values that tell capitals from small letters."""
    values = BYTE_VALUES.copy()
    values[65:91] = np.random.default_rng(20).integers(1, 1 << 63, 26, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values


EXACT_VALUES = _exact_values()


def _rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on."""
    rolled = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + hashes[k:k + len(rolled)]
    return mix(rolled)


def window_blocks(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS):
    """The blocks of a batch of texts.

    Returns, per block, its row, the word it starts with, its number of
    windows and its anchor, and the hashes of all windows, block after block.
    """
    hashes, _, bounds = hash_words(data, offsets, EXACT_VALUES)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= bounds[1:][row])
    if not len(starts):
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    groups = _rolled(hashes, anchor_words)
    least, place = groups[starts], starts.copy()
    for k in range(1, window - anchor_words + 1):
        other = groups[starts + k]
        less = other < least
        least, place = np.where(less, other, least), np.where(less, starts + k, place)
    begins = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1))))
    counts = np.diff(np.append(begins, len(starts)))
    first = starts[begins]
    return row[first], first - bounds[:-1][row[first]], counts, least[begins], _rolled(hashes, window)[starts]


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """Anchors of at least two blocks of the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                anchors, blocks = np.unique(window_blocks(data, offsets)[3], return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(anchors.view(np.int64)), "blocks": pa.array(blocks, pa.int64())})

    return (texts.select("text").mapInArrow(run, "anchor long, blocks long")
            .groupBy("anchor").agg(F.sum("blocks").alias("blocks")).filter("blocks > 1").select("anchor"))


def blocks_with_anchors(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """All blocks whose anchor is in ``anchors``, with a hash of their words and those of their windows."""
    shared, size = key_bitmap(anchors, F.col("anchor"))
    schema = "doc long, variant long, start int, windows int, anchor long, content long, hashes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, variant = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, data, offsets in text_blocks(batch.column(2)):
                row, start, counts, anchor, windows = window_blocks(data, offsets)
                wanted = in_bitmap(shared.value, anchor.view(np.int64) % size)
                if not wanted.any():
                    continue
                windows = windows[np.repeat(wanted, counts)]
                row, start, counts, anchor = row[wanted] + at, start[wanted], counts[wanted], anchor[wanted]
                ends = np.cumsum(counts)
                within = (np.arange(len(windows)) - np.repeat(ends - counts, counts)).astype(np.uint64)
                content = mix(np.add.reduceat(windows * (within * np.uint64(2) + np.uint64(1)), ends - counts) + counts.astype(np.uint64))
                hashes = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(np.append(0, ends * 8).astype(np.int32)),
                                                                       pa.py_buffer(np.ascontiguousarray(windows))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[row]), pa.array(variant[row]), pa.array(start, pa.int32()), pa.array(counts, pa.int32()),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), hashes],
                    names=["doc", "variant", "start", "windows", "anchor", "content", "hashes"])

    return texts.select("doc", "variant", "text").mapInArrow(run, schema)


def _single_windows(blocks: DataFrame) -> DataFrame:
    """One row per window of ``blocks``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, variant, start, counts, anchor = (batch.column(k).to_numpy() for k in range(5))
            hashes = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.int64)
            place = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(len(hashes))
            yield pa.RecordBatch.from_arrays([*(pa.array(np.repeat(c, counts)) for c in (doc, variant)), pa.array(place, pa.int32()),
                                              pa.array(np.repeat(anchor, counts)), pa.array(hashes)],
                                             names=["doc", "variant", "start", "anchor", "content"])

    return (blocks.select("doc", "variant", "start", "windows", "anchor", "hashes")
            .mapInArrow(run, "doc long, variant long, start int, anchor long, content long"))


def _first_places(rows: DataFrame) -> DataFrame:
    """Where each content stands first, and how often it stands anywhere."""
    return rows.groupBy("anchor", "content").agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("places"))


def _later(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows that repeat an earlier one."""
    return join_counted(rows, firsts.filter("places > 1"), ["anchor", "content"], "places").filter(F.struct(*PLACE) != F.col("first"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Every window that also starts earlier: (doc, variant, start, windows), ``windows`` of them in a row from ``start`` on."""
    blocks = keep(blocks_with_anchors(texts, keep(repeated_anchors(texts), "anchors")), "blocks")
    places = blocks.select(*PLACE, "windows", "anchor", "content")
    firsts = keep(_first_places(places), "first-blocks")
    # The same anchor in different blocks: a passage begins or ends here, so single windows decide.
    contexts = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).filter("contexts > 1")
    ends = join_counted(firsts.select("anchor", "first.*"), keep(contexts, "contexts"), ["anchor"], "contexts").select(*PLACE)
    windows = keep(_single_windows(blocks.join(ends, PLACE, "left_semi")), "windows")
    single = _later(windows, keep(_first_places(windows), "first-windows")).select(*PLACE, F.lit(1).alias("windows"))
    return _later(places, firsts).select(*PLACE, "windows").unionByName(single)


def without_words(text: str | None, repeats: list[tuple[int, int]] | None, window: int = WINDOW) -> tuple[int, int, str]:
    """Number of words, number removed, and the words that stay, joined by one space."""
    words = (text or "").encode().split()  # bytes are split at ASCII white space only
    if not repeats:
        return len(words), 0, b" ".join(words).decode()
    edges = np.zeros(len(words) + 1, np.int64)
    spans = np.array(repeats, np.int64)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 0] + spans[:, 1] + window - 1, -1)
    stays = np.cumsum(edges)[:-1] == 0
    return len(words), int(len(words) - stays.sum()), b" ".join(compress(words, stays.tolist())).decode()


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_removed and the text that is left (``kept``).

    Words are runs of anything but ASCII white space, compared as they are.
    Every word is removed that lies in ``WINDOW`` consecutive words which also
    start earlier: in a document with a smaller id, or before in the same one.
    Passages are judged on the given texts, not on what is left of them.  A
    null text has no words.  Documents without an id count as the last ones.
    If an id has several texts they are ordered by a hash; a repeated row gets the same result as the
    first.  Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), text.alias("text"))
    hashed = F.xxhash64("text")
    shared = keep(rows.select("id", "doc", hashed.alias("hash")).groupBy("doc").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
                  .filter("least <> most").select("doc", F.lit(True).alias("shared")), "shared-ids")
    rows = rows.join(shared, "doc", "left").withColumn("variant", F.when(F.col("shared"), hashed).otherwise(0))
    repeats = (repeated_windows(rows).groupBy("doc", "variant")
               .agg(F.collect_list(F.struct("start", F.col("windows").alias("count"))).alias("repeats")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                spans = [None if r is None else [(s["start"], s["count"]) for s in r] for r in part.column(2).to_pylist()]
                done = [without_words(*pair) for pair in zip(part.column(1).to_pylist(), spans, strict=True)]
                n_words, removed, kept = zip(*done, strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                                 names=["id", "n_words", "n_removed", "kept"])

    whole = rows.join(repeats, ["doc", "variant"], "left").select("id", "text", "repeats")
    return (whole.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_column))


def deduplicated_passages(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table without repeated passages, each text as a digest."""
    return (remove_repeated_passages(read_table(spark, base, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
