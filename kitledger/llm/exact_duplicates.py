"""Exact duplicates through content-defined chunks.

A text is cut after words whose hash meets a condition, so equal passages give
equal chunks wherever they stand.  A chunk is known by a 64-bit hash; all
hashes are checked against the chunks' SHA-256 digests, and chunks that share
a hash but not a digest get different variant numbers.  Two texts are equal
when their ordered lists of chunk identifiers are.  Only identifiers are ever
moved: a long text is read once and stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.tables import keep
from kitledger.sources.tables import read_table

CHUNK_WORDS = 128


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_chunks(text: Column, chunk_words: int = CHUNK_WORDS) -> Column:
    """Cut a normalised text after words whose hash is a multiple of ``chunk_words``.

    A normalised text has no line feed, so one can mark the cuts.
    """
    marked = F.transform(F.split(text, " "), lambda word: F.when(
        F.pmod(F.xxhash64(word), F.lit(chunk_words)) == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    return F.split(F.array_join(marked, " "), "\n ")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after runs of ASCII white space
    became one space each; null is an empty text.  Of equal texts the row with
    the smallest id stays, and one of them if that row is repeated.  Rows
    without an id never stay beside rows that have one.  Other columns are
    ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), normalized(F.col(text_column)).alias("text"))
    chunks = keep(
        texts.select("id", F.sha2("text", 256).alias("text_sha256"),
                     F.posexplode(content_chunks(F.col("text"), chunk_words)).alias("place", "chunk"))
        .select("id", "text_sha256", "place", F.xxhash64("chunk").alias("hash"),
                F.unhex(F.sha2("chunk", 256)).alias("digest")), "chunks")
    verified = chunks.groupBy("hash").agg(F.array_sort(F.collect_set("digest")).alias("variants"))
    identified = chunks.join(verified, "hash").select(
        "id", "text_sha256", "place", "hash", F.array_position("variants", F.col("digest")).cast("int").alias("variant"))
    recipes = keep(
        identified.groupBy("id", "text_sha256")
        .agg(F.array_sort(F.collect_set(F.struct("place", "hash", "variant"))).alias("recipe"),
             F.count_if(F.col("place") == 0).alias("copies")), "recipes")
    groups = recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (recipes.join(groups, "recipe")
            .select("id", "keep_id", "group_size", "text_sha256",
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table."""
    return exact_duplicates(read_table(spark, base, "documents"))


#: The same groups by comparing whole normalised texts.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
