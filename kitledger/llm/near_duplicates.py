"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word shingles is hashed once; the smallest hash in each
of ``BINS`` ranges is its signature, and empty ranges borrow from full ones
("optimal densification").  Bands of the signature are bucket keys.  Inside a
bucket every document is compared only with the bucket's smallest id, a star,
so the number of pairs grows with the documents and not with their square.

A star alone can lose a link between two documents that are both unlike the
centre.  Buckets whose documents are still in different components after the
stars are therefore searched completely: their documents meet in blocks, and
only links that join components leave a task.  Every link is confirmed on the
full shingle sets, made from the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm import words
from kitledger.llm.components import connected_components
from kitledger.llm.membership import rows_with_keys
from kitledger.llm.tables import keep
from kitledger.sources.tables import read_table

BINS = 128
BAND_ROWS = 4
BANDS = BINS // BAND_ROWS
BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
# A pair whose signatures agree in fewer bins than this share is no candidate: at a similarity of 0.75 the
# share has a deviation below 0.04 in large sets.  Pairs of smaller sets than ``SURE`` are always compared in full.
AGREEMENT = 0.55
SURE = 400
BLOCK = 256

SIGNATURE_SCHEMA = "id long, n_shingles long, print binary, signature binary, bands array<long>"


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values per non-empty set; equal bins estimate the Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), sizes)
    cell = rows * BINS + (values >> BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))  # sets are sorted: first is smallest
    bins = np.zeros(len(sets) * BINS, np.uint64)
    full = np.zeros(len(sets) * BINS, bool)
    bins[cell[first]] = values[first]
    full[cell[first]] = True
    bins, full = bins.reshape(-1, BINS), full.reshape(-1, BINS)
    source, done, todo = bins.copy(), full.copy(), np.arange(len(sets))
    attempt = 0
    while len(todo := todo[~done[todo].all(axis=1)]):
        attempt += 1
        lender = (words.mix(np.arange(BINS, dtype=np.uint64) * np.uint64(1000003) + np.uint64(attempt))
                  % np.uint64(BINS)).astype(np.int64)
        borrow = ~done[todo] & full[todo][:, lender]
        part, lent = source[todo], bins[todo][:, lender]
        part[borrow] = lent[borrow]
        source[todo] = part
        done[todo] |= borrow
    return source


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit bucket key per band, different for every band."""
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.text_blocks(batch.column(1)):
                hashes, _, bounds = words.hash_words(data, offsets)
                sets = list(words.shingle_sets(hashes, bounds, shingle_words))
                filled = [k for k, s in enumerate(sets) if len(s)]
                prints, marks, keys = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                if filled:
                    signed = signatures([sets[k] for k in filled])
                    bands = band_keys(signed).view(np.int64)
                    short = (signed & np.uint64(255)).astype(np.uint8)
                    for row, k in enumerate(filled):
                        low, high = sets[k].sum(), (words.mix(sets[k] ^ np.uint64(0x5851F42D4C957F2D))).sum()
                        prints[k] = np.array([low, high, len(sets[k])], np.uint64).tobytes()
                        marks[k], keys[k] = short[row].tobytes(), bands[row]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints, pa.binary()), pa.array(marks, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "print", "signature", "bands"])
    return run


def _text_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    found = []
    for _, data, offsets in words.text_blocks(texts):
        hashes, _, bounds = words.hash_words(data, offsets)
        found.extend(words.shingle_sets(hashes, bounds, shingle_words))
    return found


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """100 * intersection >= percent * union, on distinct sorted sets."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _confirm(shingle_words: int, percent: int):
    """Keep the pairs (a, text_a, b, text_b) whose full sets are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                left, right = _text_sets(batch.column(1), shingle_words), _text_sets(batch.column(3), shingle_words)
                alike = pa.array([_alike(a, b, percent) for a, b in zip(left, right, strict=True)], pa.bool_())
                yield batch.select([0, 2]).filter(alike)
    return run


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, sure, mark_a, mark_b) that are to be compared in full."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BINS) for k in (3, 4))
            yield batch.select([0, 1]).filter(pa.array(((a == b).mean(axis=1) >= AGREEMENT) | batch.column(2).to_numpy(zero_copy_only=False)))


def _near_others(table: pa.Table) -> pa.Table:
    """The documents of two blocks whose signature agrees with that of another component."""
    parts, side = table["component"].to_numpy(), table["side"].to_numpy()
    marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, BINS)
    cell, near = table["cell"][0].as_py(), np.zeros(len(parts), bool)
    right = np.flatnonzero(side == cell["j"])
    for row in np.flatnonzero(side == cell["i"]).tolist():
        others = right[parts[right] != parts[row]]
        found = others[(marks[others] == marks[row]).mean(axis=1) >= AGREEMENT]
        near[found] = True
        near[row] |= len(found) > 0
    return table.filter(pa.array(near))


def _search_block(shingle_words: int, percent: int):
    """Links between components among the documents of two blocks of one bucket."""
    def run(table: pa.Table) -> pa.Table:
        ids, parts = table["id"].to_numpy(), table["component"].to_numpy()
        side = table["side"].to_numpy()
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, BINS)
        cell = table["cell"][0].as_py()
        parent = {p: p for p in parts.tolist()}

        def root(p: int) -> int:
            while parent[p] != p:
                parent[p] = parent[parent[p]]
                p = parent[p]
            return p

        sets: dict[int, np.ndarray] = {}

        def of(row: int) -> np.ndarray:
            if row not in sets:
                sets[row] = _text_sets(table["text"].slice(row, 1).combine_chunks(), shingle_words)[0]
            return sets[row]

        links = []
        inside = cell["i"] == cell["j"]
        left = np.arange(len(ids)) if inside else np.flatnonzero(side == cell["i"])
        right = left if inside else np.flatnonzero(side == cell["j"])
        for row in left.tolist():
            others = right[right > row] if inside else right
            others = others[parts[others] != parts[row]]
            agree = (marks[others] == marks[row]).mean(axis=1)
            near = np.flatnonzero(agree >= AGREEMENT)
            for other in others[near[np.argsort(-agree[near], kind="stable")]].tolist():
                a, b = root(int(parts[row])), root(int(parts[other]))
                if a != b and _alike(of(row), of(other), percent):
                    parent[a] = b
                    links.append((int(ids[row]), int(ids[other])))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Documents are linked when ``100 * intersection >= percent * union`` of
    their distinct shingles of ``shingle_words`` white-space separated words,
    A-Z counted as a-z.  A text with fewer words is one shingle.  Null and
    blank texts have no shingles and are linked with nothing.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row that has it.  Repeated rows each get a row; rows that share an id
    count as one document.  A row without an id takes the component of equal
    texts, or null.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = keep(texts.mapInArrow(_sign(shingle_words), SIGNATURE_SCHEMA), "signatures")

    # Documents with equal sets share one node, the smallest id among them.
    nodes = keep(signed.where("print is not null").groupBy("print")
                 .agg(F.min_by(F.struct("id", "signature", "bands", "n_shingles"), "id").alias("first"))
                 .select("print", "first.*").where("id is not null"), "nodes")
    members = nodes.select("id", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = keep(members.join(centres, "bucket"), "buckets")
    pairs = keep(members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(),
                 "pairs")

    # Signatures and set sizes rule out most pairs; only documents of the others are read again for their full sets.
    of = lambda end: nodes.select(F.col("id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("signature").alias(f"mark_{end}"))
    less, more = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    pairs = keep(pairs.join(of("a"), "a").join(of("b"), "b").where(100 * less >= percent * more)
                 .select("a", "b", (less < SURE).alias("sure"), "mark_a", "mark_b").mapInArrow(_agreeing, "a long, b long"), "near-pairs")

    def texts_of(ids: DataFrame) -> DataFrame:
        return keep(rows_with_keys(texts, keep(ids.distinct(), "wanted"), "id"), "texts")

    wanted = texts_of(pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))))
    linked = keep(
        pairs.join(wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "text_a", "b", "text_b").mapInArrow(_confirm(shingle_words, percent), "a long, b long"), "links")
    found = connected_components(linked)

    # Buckets that still hold several components are searched block by block.  Documents of a
    # bucket's main component meet the others, but not each other.
    placed = (members.where("size > 2").join(found.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
             .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.max("n").alias("mains"), F.sum("n").alias("all"))
             .where("mains < all"))
    blocks = lambda count: F.ceil(F.expr(count) / BLOCK).cast("int")
    placed = (placed.join(mixed, "bucket")
              .withColumn("is_main", F.col("component") == F.col("main"))
              .withColumn("others", blocks("all - mains"))
              .withColumn("side", F.when(F.col("is_main"), F.col("others") + F.pmod(F.xxhash64("id"), blocks("mains")))
                          .otherwise(F.pmod(F.xxhash64("id"), F.col("others"))).cast("int"))
              .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(
                  F.col("is_main"), 0).otherwise(blocks("mains")))))
              .select("id", "component", "side", F.struct("bucket", F.least("side", "meets").alias("i"),
                                                          F.greatest("side", "meets").alias("j")).alias("cell")))
    signed_blocks = placed.join(nodes.select("id", "signature"), "id")
    near = keep(signed_blocks.groupBy("cell").applyInArrow(_near_others, signed_blocks.schema), "near-others")
    searched = keep(near.join(texts_of(near.select("id")), "id").groupBy("cell").applyInArrow(_search_block(shingle_words, percent), "a long, b long"), "links")
    joined = connected_components(found.toDF("a", "b").unionByName(searched))

    named = (nodes.select("print", "id").join(joined.withColumnRenamed("node", "id"), "id", "left")
             .select("print", F.coalesce("component", "id").alias("component")))
    return (signed.select("id", "n_shingles", "print").join(named, "print", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, base, "documents"))
