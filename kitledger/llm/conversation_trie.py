"""Prefix trie of conversations that are put together from others.

A rebuilt conversation is the head of a base conversation followed by its own
later turns.  Conversations that start alike share the nodes of their common
turns, so the trie shows what training on shared prefixes once would save.

No rebuilt text is ever made.  Every turn becomes a digest, and the turns up
to a place become a product in a monoid: (value, length) pairs whose product
is (x + y * base ** length(x), sum of lengths).  The fingerprint of a rebuilt
prefix is the stored product of the base's head times that of the own turns
after it, which two stored products give.  Prefixes with one fingerprint form
a node, once all of them are seen to follow one parent with one last turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitledger.llm.tables import join_counted, keep
from kitledger.operators.orders import running_number
from kitledger.sources.tables import read_table

PRIME = (1 << 31) - 1
LANES = range(4)  # products to four random bases: 124 bits
# A conversation is worked on in blocks of so many turns, so a very long one is spread over tasks.
BLOCK = 1024
# Ids of a node are hashed in pieces of so many neighbouring ids.
PIECE = 8192
NODE = ["depth", "node_a", "node_b"]


class Trie(NamedTuple):
    """``nodes`` of the trie, and for every conversation the node where it ``ends``."""

    nodes: DataFrame
    ends: DataFrame


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponent modulo PRIME; a negative exponent gives the inverse."""
    left = exponents.astype(np.int64) % (PRIME - 1)
    found, square = np.ones(len(left), np.int64), base % PRIME
    while left.any():
        found = np.where(left & 1, found * square % PRIME, found)
        square, left = square * square % PRIME, left >> 1
    return found


def _with_longs(rows: DataFrame, names: list[str], make) -> DataFrame:
    """Add long columns that ``make`` computes from each Arrow batch."""
    schema = T.StructType([*rows.schema.fields, *(T.StructField(name, T.LongType()) for name in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in make(batch))], names=schema.names)

    return rows.mapInArrow(run, schema)


def running_sums(rows: DataFrame, key: str, position: str, columns: list[str], block: int, backwards: bool = False) -> DataFrame:
    """Replace ``columns`` by their sums up to ``position``, or from it on, per ``key``.

    Blocks are summed by themselves and shifted by the sums of the blocks before them.
    """
    rows = rows.withColumn("block", F.floor(F.col(position) / block) * (-1 if backwards else 1))
    order = F.col(position).desc() if backwards else F.col(position)
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (rows.groupBy(key, "block").agg(*[F.sum(c).alias(f"{c}_start") for c in columns])
              .select(key, "block", *[F.coalesce(F.sum(f"{c}_start").over(before), F.lit(0)).alias(f"{c}_start") for c in columns]))
    summed = rows.withColumns({c: F.sum(c).over(within) for c in columns}).join(starts, [key, "block"])
    return (summed.withColumns({c: F.col(c) + F.col(f"{c}_start") for c in columns})
            .drop("block", *[f"{c}_start" for c in columns]))


def turn_products(turns: DataFrame, bases: list[int], block: int) -> DataFrame:
    """Every turn with its place, digest, words and the products of all turns before it (``q``) and up to it (``p``)."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    # The texts are read once and stay where they are; a few characters settle the order of turns with one number.
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(64)).alias("start"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"))
    numbered = running_number(rows, ["conv_id"], F.coalesce(F.floor(F.col("turn") / block), F.lit(-(1 << 62))),
                              [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("digest")], "place")
    numbered = numbered.select("conv_id", "place", "digest", "n_words")

    def terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        digest, place = batch.column(2).cast(pa.binary(32)), batch.column(1).to_numpy()
        raw = np.frombuffer(digest.buffers()[1], np.uint8)[32 * digest.offset:32 * (digest.offset + len(digest))].reshape(-1, 32)
        yield from np.ascontiguousarray(raw[:, :16]).view(np.int64).T
        values = np.ascontiguousarray(raw[:, 16:]).view(np.uint32).astype(np.int64) % PRIME
        for lane, base in enumerate(bases):
            yield values[:, lane] * powers(base, place) % PRIME

    lanes = [f"t{i}" for i in LANES]
    with_terms = _with_longs(numbered, ["turn_a", "turn_b", *lanes], terms).drop("digest")
    sums = running_sums(with_terms.withColumns({f"p{i}": F.col(f"t{i}") for i in LANES}), "conv_id", "place", [f"p{i}" for i in LANES], block)
    return sums.select("conv_id", "place", "n_words", "turn_a", "turn_b", *[(F.col(f"p{i}") % PRIME).alias(f"p{i}") for i in LANES],
                       *[F.pmod(F.col(f"p{i}") - F.col(f"t{i}"), F.lit(PRIME)).alias(f"q{i}") for i in LANES])


def _packed(lane) -> tuple[Column, Column]:
    """Four values below PRIME in two longs."""
    return F.shiftleft(lane(0), 31) + lane(1), F.shiftleft(lane(2), 31) + lane(3)


def _prefixes(rows: DataFrame, depth: Column, here, above, ends: Column, source: Column) -> DataFrame:
    (a, b), (parent_a, parent_b) = _packed(here), _packed(above)
    return rows.select("conv_id", depth.cast("long").alias("depth"), a.alias("node_a"), b.alias("node_b"), parent_a.alias("parent_a"),
                       parent_b.alias("parent_b"), "turn_a", "turn_b", "n_words", ends.alias("ends"), source.alias("source_conv_id"),
                       F.col("place").alias("source_place"))


def rebuilt_prefixes(products: DataFrame, base: Column, head: Column, bases: list[int], block: int) -> DataFrame:
    """One row per rebuilt conversation and prefix: its fingerprint, that of the prefix before, and the turn it ends with."""
    lanes = list(LANES)
    cut = F.max(F.when(F.col("place") <= head, F.struct("place", *[f"p{i}" for i in lanes])))
    own = (products.groupBy("conv_id").agg(F.max("place").alias("n_own"), cut.alias("cut"))
           .select("conv_id", "n_own", base.alias("base"), head.cast("long").alias("head"), *[F.coalesce(f"cut.p{i}", F.lit(0)).alias(f"cut{i}") for i in lanes]))
    heads = (own.select("conv_id", "head", "base", "n_own")
             .join(products.withColumnRenamed("conv_id", "base"), "base").filter("place <= head"))
    joined = (heads.groupBy("conv_id").agg(F.max(F.struct("place", *[f"p{i}" for i in lanes])).alias("h"))
              .select("conv_id", F.col("h.place").alias("n_head"), *[F.col(f"h.p{i}").alias(f"head{i}") for i in lanes]))
    own = own.join(joined, "conv_id", "left").fillna(0, ["n_head", *[f"head{i}" for i in lanes]])
    own = keep(_with_longs(own, [f"shift{i}" for i in lanes], lambda batch: [
        powers(base, batch.column("n_head").to_numpy() - batch.column("head").to_numpy()) for base in bases]), "trie-heads")
    length = F.col("n_head") + F.greatest(F.col("n_own") - F.col("head"), F.lit(0))
    nothing = F.lit(None).cast("long")
    root = _prefixes(own.withColumns({"turn_a": F.lit(0), "turn_b": F.lit(0), "n_words": F.lit(0), "place": nothing}), F.lit(0),
                     lambda i: F.lit(0).cast("long"), lambda i: F.lit(0).cast("long"), length == 0, nothing)
    short = own.select("conv_id", length.alias("length"))
    first = _prefixes(heads.join(short, "conv_id"), F.col("place"), lambda i: F.col(f"p{i}"), lambda i: F.col(f"q{i}"),
                      F.col("place") == F.col("length"), F.col("base"))
    blocks = own.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("n_own") / block))))
    later = products.withColumn("block", F.floor(F.col("place") / block)).join(blocks, ["conv_id", "block"]).filter("place > head")
    times = lambda name: lambda i: (F.col(f"head{i}") + F.col(f"shift{i}") * F.pmod(F.col(f"{name}{i}") - F.col(f"cut{i}"), F.lit(PRIME))) % PRIME
    rest = _prefixes(later, F.col("place") - F.col("head") + F.col("n_head"), times("p"), times("q"), F.col("place") == F.col("n_own"), F.col("conv_id"))
    return root.unionByName(first).unionByName(rest)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the smallest member of each node's parent."""
    parents = nodes.filter("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                                                    F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    found = join_counted(nodes.filter("depth > 0"), parents, ["depth", "parent_a", "parent_b"], "siblings").drop("siblings")
    return found.unionByName(nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))


def prefix_trie(turns: DataFrame, base: Column, head: Column, block: int = BLOCK, seed: int = 1) -> Trie:
    """The trie of all rebuilt conversations.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken in order of ``turn``, null first, and then of role and
    text; a repeated row is a turn of its own.  A null role or text is empty,
    and rows without a conv_id are left out.  ``base`` and ``head`` are
    expressions of ``conv_id``: a conversation is rebuilt as the first
    ``head`` turns of conversation ``base`` (all if it has fewer, none if it is
    absent) and its own turns after its first ``head``.

    Every distinct sequence of turns that a rebuilt conversation starts with
    is a node, from the root without turns (depth 0) on.  ``nodes`` has its
    smallest member as conv_id, the parent's, the numbers of members
    (n_convs), children and leaves below, and ``saved_tokens``: what sharing the
    node and those below saves, in words.  ``source_conv_id`` and
    ``source_place`` tell where its last turn is stored.  ``ends`` has each
    conversation and the key of its last node.  No turns give no nodes.

    Fingerprints that mix two sequences are noticed, and another seed is tried.
    """
    bases = [int(b) for b in np.random.default_rng(seed).integers(1 << 16, PRIME - 1, len(LANES))]
    products = keep(turn_products(turns, bases, block), "trie-turns")
    prefixes = keep(rebuilt_prefixes(products, base, head, bases, block), "trie-prefixes")
    same = ["parent_a", "parent_b", "turn_a", "turn_b"]
    nodes = keep(prefixes.groupBy(*NODE).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("n_words").alias("n_words"),
        *[F.min(c).alias(c) for c in same], *[F.max(c).alias(f"{c}_most") for c in same]), "trie-nodes")
    mixed = " or ".join(f"{c} <> {c}_most" for c in same)
    if not nodes.filter(mixed).isEmpty():
        return prefix_trie(turns, base, head, block, seed + 1)
    children = (nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = (nodes.select(*NODE, "parent_a", "parent_b", "conv_id", "n_convs", "n_words").join(children, NODE, "left").fillna(0, ["n_children"]))
    nodes = keep(nodes, "trie-children")
    # A node's own worth is booked on its smallest member.  Summed from the end of each conversation up, and then over the
    # members of a node, that is the worth of all nodes below it, each counted once.
    worth = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"), F.lit(True).alias("named"))
    booked = (prefixes.select("conv_id", *NODE, "source_conv_id", "source_place").join(worth, ["conv_id", "depth"], "left")
              .fillna(0, ["n_leaves", "saved_tokens"]))
    source = [F.max(F.when(F.col("named"), F.col(c))).alias(c) for c in ("source_conv_id", "source_place")]
    below = (running_sums(booked, "conv_id", "depth", ["n_leaves", "saved_tokens"], block, backwards=True)
             .groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), *source))
    whole = _with_parents(nodes).join(below, NODE)
    return Trie(whole.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "source_conv_id", "source_place"),
                prefixes.filter("ends").select("conv_id", *NODE))


def id_digests(ends: DataFrame, key: list[str], ids: str) -> DataFrame:
    """SHA-256 of the ids of each ``key``, in decimal, ascending and joined by commas.

    Neighbouring ids are joined to pieces in parallel.  The pieces of a key
    then pass through one hash in order, so nothing is held whole.
    """
    pieces = (ends.groupBy(*key, F.floor(F.col(ids) / PIECE).alias("piece"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(ids)), lambda i: i.cast("string")), ",").alias("ids")))
    ordered = pieces.repartition(*key).sortWithinPartitions(*key, "piece").select(*key, "ids")
    schema = T.StructType([*(ordered.schema[name] for name in key), T.StructField("ends_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            columns = [column.to_pylist() for column in batch.columns]
            for *at, text in zip(*columns, strict=True):
                if at != current:
                    if current is not None:
                        done.append([*current, digest.hexdigest()])
                    current, digest = at, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done])
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [*current, digest.hexdigest()], strict=True))])

    return ordered.mapInArrow(run, schema)


def conversation_tree(spark: SparkSession, base: str) -> DataFrame:
    """The trie of the ``conversations`` table, each rebuilt on the first conversation of its twenty."""
    first = F.col("conv_id") - F.col("conv_id") % 20
    trie = prefix_trie(read_table(spark, base, "conversations"), first, F.crc32(F.col("conv_id").cast("string")) % 4)
    hashed = trie.nodes.join(id_digests(trie.ends, NODE, "conv_id"), NODE, "left")
    return hashed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
