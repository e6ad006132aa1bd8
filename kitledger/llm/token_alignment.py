"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model.  Where
tokens of both end at the same byte, the text is cut into groups; tokens of
one group belong together.  Over a corpus this tells which token of B stands
for a token of A, for instance to carry embeddings over to a new vocabulary.

The cuts come from merging the two sorted lists of token ends.  A merge path
divides them: a binary search along evenly spaced diagonals finds how many
ends of A and of B precede each piece, so every piece merges an equal number
of ends by itself.  Groups that reach over a piece's edge are stitched from
the cuts on both sides.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.tables import keep
from kitledger.sources.tables import read_table

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16          # token ends that a piece merges
BLOCK_CHARS = 1 << 19    # texts aligned together; a longer text is a block of its own
MOST_LINKS = 1 << 22     # links held at a time
PAIRS_AT_ONCE = 1 << 22  # pair counts that a task looks up at a time (48 MB)


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + k): b for k, b in enumerate(hidden)}}


class Tokenizers:
    """Both tokenizers, and the bytes of every token of theirs."""

    def __init__(self, vocabulary: bytes, model: bytes):
        spec, byte_of = json.loads(vocabulary)["model"], printable_bytes()
        ranks = {bytes(byte_of[c] for c in token): number for token, number in spec["vocab"].items() if all(c in byte_of for c in token)}
        merged = [spec["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow its merges")
        special = {t["id"] for t in json.loads(vocabulary)["added_tokens"]}
        ranks = {token: number for token, number in ranks.items() if number not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        a_bytes = [b""] * (max(spec["vocab"].values()) + 1)
        for token, number in ranks.items():
            a_bytes[number] = token
        b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
                   for i in range(self.b.vocab_size())]
        self.bytes = [pa.array(b, pa.large_binary()) for b in (a_bytes, b_bytes)]
        self.lengths = [np.array([len(token) for token in b], np.int64) for b in (a_bytes, b_bytes)]
        # Each id in decimal, followed by a comma, or by what ends A's and B's part of a group.
        self.names = pa.array([f"{i}{mark}".encode() for size, last in zip(map(len, (a_bytes, b_bytes)), "|;", strict=True)
                               for i in range(size) for mark in (",", last)], pa.large_binary())

    def encode(self, text: str) -> list[np.ndarray]:
        """The ids of both tokenizers for a space and the text; B adds the space itself."""
        return [np.array(self.a.encode_ordinary(" " + text), np.int64), np.array(self.b.encode(text), np.int64)]


@lru_cache(maxsize=1)
def load(files: tuple[str, str]) -> Tokenizers:
    """The tokenizers of two base64 texts, loaded once per process."""
    return Tokenizers(*map(base64.b64decode, files))


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> list[tuple[int, int]]:
    """Where every ``piece``-th place of the merged lists lies in ``a`` and in ``b``; of equal values that of ``a`` comes first.

    Equal values are never parted: the edge moves behind both.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        more = open_.copy()
        more[open_] = a[middle[open_]] <= b[(diagonal - middle - 1)[open_]]
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    edges = []
    for i, j in zip(low.tolist(), (diagonal - low).tolist(), strict=True):
        edges.append((i, j + (0 < i and j < len(b) and a[i - 1] == b[j])))
    return edges


def common_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` lie up to each end they share, from 0 on."""
    cuts_a, cuts_b, edges = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], merge_path(a, b, piece)
    for (i, j), (next_i, next_j) in zip(edges, edges[1:], strict=False):
        _, at_a, at_b = np.intersect1d(a[i:next_i], b[j:next_j], assume_unique=True, return_indices=True)
        cuts_a.append(at_a + i + 1)
        cuts_b.append(at_b + j + 1)
    return np.concatenate(cuts_a), np.concatenate(cuts_b)


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a group, as sorted keys (owner, a, b) with the number of their links.

    ``owner`` is the document of each group and a key is
    owner * width + a * (ids of B) + b, with ``a`` given times the ids of B.
    """
    size_a, size_b = np.diff(cuts_a), np.diff(cuts_b)
    keys, times = [], []
    large = size_a * size_b > MOST_LINKS
    for g in np.flatnonzero(large):  # a group without common ends for long: count its ids first
        (ids_a, n_a), (ids_b, n_b) = (np.unique(x[c[g]:c[g + 1]], return_counts=True) for x, c in ((a, cuts_a), (b, cuts_b)))
        step = max(1, MOST_LINKS // len(ids_b))
        for at in range(0, len(ids_a), step):
            keys.append((owner[g] * width + ids_a[at:at + step, None] + ids_b).ravel())
            times.append((n_a[at:at + step, None] * n_b).ravel())
    group = np.repeat(np.arange(len(size_a)), size_a)
    links = np.where(large, 0, size_b)[group]
    part = np.cumsum(links) // MOST_LINKS
    for at, end in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right")), strict=True):
        n, of = links[at:end], group[at:end]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found, count = np.unique(np.repeat(owner[of] * width + a[at:end], n) + b[np.repeat(cuts_b[of], n) + within], return_counts=True)
        keys.append(found)
        times.append(count)
    if len(keys) == 1:
        return keys[0], times[0]
    every, place = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_inverse=True)
    total = np.zeros(len(every), np.int64)
    np.add.at(total, place, np.concatenate([np.zeros(0, np.int64), *times]))
    return every, total


class Aligned(NamedTuple):
    """What one document's alignment comes to; ``pairs`` are a * (ids of B) + b, each once, with the number of links."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups_sha256: str = ""
    pairs: np.ndarray | tuple = ()
    links: np.ndarray | tuple = ()


def align_texts(texts: list[str | None], tokenizers: Tokenizers) -> list[Aligned]:
    """Align a block of texts; those without tokens, or whose tokens don't give back the text, have no groups."""
    result, ids, good = [Aligned()] * len(texts), ([], []), []
    for row, text in enumerate(texts):
        if text:
            found, whole = tokenizers.encode(text), pa.py_buffer(b" " + text.encode())
            if all(size[x].sum() == len(whole) and whole.equals(names.take(pa.array(x)).buffers()[2].slice(0, len(whole)))
                   for size, names, x in zip(tokenizers.lengths, tokenizers.bytes, found, strict=True)):
                good.append(row)
                for kept, x in zip(ids, found, strict=True):
                    kept.append(x)
    if not good:
        return result
    (a, b), (ends_a, ends_b) = map(np.concatenate, ids), [np.cumsum([len(x) for x in kept]) for kept in ids]
    size_a, size_b = map(len, tokenizers.lengths)
    cuts_a, cuts_b = common_cuts(np.cumsum(tokenizers.lengths[0][a]), np.cumsum(tokenizers.lengths[1][b]))
    groups = np.searchsorted(cuts_a, ends_a)  # the last byte of a text ends a token of both, so no group leaves its text
    owner = np.repeat(np.arange(len(good)), np.diff(groups, prepend=0))
    n_a, n_b = np.diff(cuts_a), np.diff(cuts_b)
    # Write the ids group by group, A's part before B's.
    order = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cuts_a[1:] - 1] = last_b[cuts_b[1:] - 1] = 1
    order[np.arange(len(a)) + np.repeat(cuts_b[:-1], n_a)] = 2 * a + last_a
    order[np.arange(len(b)) + np.repeat(cuts_a[1:], n_b)] = 2 * (size_a + b) + last_b
    names = tokenizers.names.take(pa.array(order))
    offsets, text = np.frombuffer(names.buffers()[1], np.int64), memoryview(names.buffers()[2])
    keys, times = linked_pairs(a * size_b, b, cuts_a, cuts_b, owner, size_a * size_b)
    borders = np.searchsorted(keys, np.arange(len(good) + 1) * (size_a * size_b))
    start_a = start_b = start_group = 0
    for k, row in enumerate(good):
        begin, end = offsets[start_a + start_b], offsets[ends_a[k] + ends_b[k]] - 1
        own = slice(borders[k], borders[k + 1])
        result[row] = Aligned(int(ends_a[k]) - start_a, int(ends_b[k]) - start_b, int(groups[k]) - start_group, int(times[own].sum()),
                              hashlib.sha256(text[begin:end]).hexdigest(), keys[own] - k * size_a * size_b, times[own])
        start_a, start_b, start_group = int(ends_a[k]), int(ends_b[k]), int(groups[k])
    return result


def _blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    block, chars = [], 0
    for text in texts:
        if block and chars + len(text or "") > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text or "")
    yield block


def aligned_documents(docs: DataFrame, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its alignment: id, row and the fields of ``Aligned``.

    ``folder`` holds the two vocabulary files (default: TOKENIZER_DIR); the
    driver reads them and sends them along.  Special tokens in a text are plain text.
    Null and empty texts, and texts that a tokenizer changes, have no tokens.  ``row`` tells
    repeated ids apart.  Other columns are ignored.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = [base64.b64encode(open(os.path.join(folder, name), "rb").read()).decode() for name in (BYTE_VOCABULARY, PIECE_MODEL)]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", *Aligned._fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load(shared.value)
        for batch in batches:
            at = 0
            for block in _blocks(batch.column(1).to_pylist()) if len(batch) else ():
                *numbers, pairs, links = zip(*align_texts(block, tokenizers), strict=True)
                offsets = pa.array(np.append(0, np.cumsum([len(p) for p in pairs])), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *values]), type_))
                         for values, type_ in ((pairs, pa.int64()), (links, pa.int32()))]
                columns = [pa.array(n, pa.string() if name == "groups_sha256" else pa.int64()) for name, n in zip(names[1:6], numbers, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(block)), *columns, *lists], names=names)
                at += len(block)

    aligned = rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<int>")
    return aligned.withColumn("row", F.monotonically_increasing_id())


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """In how many documents every pair of ids is linked, and whether it is the A id's most frequent one (ties included).

    This is the table that maps one vocabulary to the other; its size is bounded by the vocabularies.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs, pa.int64())], names=["pair", "docs"])

    counts = keep(aligned.select("pairs").mapInArrow(run, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
                  .select("pair", F.floor(F.col("pair") / b_size).alias("a"), (F.col("pair") % b_size).alias("b"), "docs"), "pair-counts")
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))  # at most one row per id of A
    return counts.join(F.broadcast(best), "a").select("pair", "a", "b", "docs", (F.col("docs") == F.col("most")).alias("is_best"))


def with_pair_counts(aligned: DataFrame, counts: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Add to each document n_best, its links that are the best of their A id, and count_sum, the counts of all its links.

    The counts are sent to the tasks in parts of a fixed size, and the sums over the parts are added up.
    """
    counts = keep(counts.select("pair", (F.col("docs") * 2 + F.col("is_best").cast("long")).alias("worth")), "pair-worth")
    slices = -(-counts.count() // pairs_at_once) or 1
    kept = [c for c in aligned.columns if c not in ("pairs", "links")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept) + ", n_best long, count_sum long"

    def look_up(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, worth = shared.value
            for batch in batches:
                pairs, links = batch.column("pairs"), batch.column("links").flatten().to_numpy()
                wanted, sizes = pairs.flatten().to_numpy(), pairs.value_lengths().to_numpy()
                at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
                value = np.where(known[at] == wanted, worth[at], 0) if len(known) else np.zeros(len(wanted), np.int64)
                ends = np.append(0, np.cumsum(sizes))
                sums = [np.diff(np.append(0, np.cumsum(v * links))[ends]) for v in (value & 1, value >> 1)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])
        return run

    parts = []
    for k in range(slices):
        part = counts.filter(F.pmod("pair", F.lit(slices)) == k).toArrow()
        pair, worth = (part.column(c).to_numpy() for c in ("pair", "worth"))
        order = np.argsort(pair)
        parts.append(aligned.select(*kept, "pairs", "links").mapInArrow(look_up(aligned.sparkSession.sparkContext.broadcast((pair[order], worth[order]))), schema))
    if slices == 1:
        return parts[0]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.groupBy(*kept).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of both vocabularies align over the ``documents`` table."""
    aligned = keep(aligned_documents(read_table(spark, base, "documents")), "aligned")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return (with_pair_counts(aligned, pair_counts(aligned, model.vocab_size()))
            .select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
