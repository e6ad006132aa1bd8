"""Prepare the ``documents`` table for training, one stage after the other.

Every stage is a function of (spark, docs, base) that works on the documents
its predecessor kept.  ``run`` writes each result to the shared folder and
reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm import decontamination, language_id, mixing, near_duplicates, sharding
from kitledger.llm.tables import keep
from kitledger.sources.tables import read_table


ROW_KEY = "row_key"
USED = ("doc_id", "text")


def with_row_key(docs: DataFrame) -> DataFrame:
    """doc_id, text, a hash of both, and all other columns in one, so that none clashes with what a stage adds.

    The hash tells rows apart that have no id or share one.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, F.xxhash64(*USED).alias(ROW_KEY), F.struct(F.lit(None).alias(""), *others).alias("others"))


def restored(columns: list[str]) -> list[Column]:
    """The columns that ``with_row_key`` was given."""
    return [F.col(c) if c in USED else F.col("others").getField(c).alias(c) for c in columns]


def in_known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or torn between two languages."""
    keyed = with_row_key(docs)
    model = language_id.fit_languages(keyed.select(F.col(ROW_KEY).alias("key"), "text", F.col("others.lang").alias("lang")))
    judged = language_id.with_languages(keyed, model)
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous")).select(restored(docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and one of rows with the same id and text.

    The smallest id of a group stays, as the likely original that the others
    resemble most.  Rows without an id, or whose id has several texts, come last.
    """
    keyed = with_row_key(docs)
    shared = keep(keyed.where("doc_id is not null").groupBy("doc_id").agg(F.min(ROW_KEY).alias("least"), F.max(ROW_KEY).alias("most"))
                  .where("least <> most").select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    own = F.col("doc_id").isNotNull() & F.col("shared").isNull()
    keyed = keyed.join(shared, "doc_id", "left").withColumn(
        ROW_KEY, F.when(own, F.col("doc_id")).otherwise(F.shiftrightunsigned(ROW_KEY, 1)))
    groups = near_duplicates.near_duplicates(keyed, ROW_KEY).where("kept").select(ROW_KEY).distinct()
    return keyed.join(groups.hint("merge"), ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select(restored(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a passage of the ``benchmark`` table."""
    keyed = with_row_key(docs)
    leaks = keep(decontamination.find_leaks(keyed, read_table(spark, base, "benchmark"), ROW_KEY).select(ROW_KEY).distinct(), "leaks")
    return keyed.join(leaks, ROW_KEY, "left_anti").select(restored(docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or drop documents so that domains reach their target shares of all tokens."""
    keyed = with_row_key(docs)
    domains = keep(keyed.select("doc_id", ROW_KEY).join(mixing.label_domains(read_table(spark, base, "labels")), "doc_id")
                   .select(F.col(ROW_KEY).alias("doc_id"), "domain"), "domains")
    rates = mixing.mix_documents(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), domains)
    copies = rates.where("copies > 0").select(F.col("doc_id").alias(ROW_KEY), "copies").distinct()
    return (keyed.join(copies.hint("merge"), ROW_KEY)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(restored(docs.columns)))


def sharded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Deal the documents out to shards by id, or by text without one, with a gapless slot in each.

    The new columns are ``shard`` and ``slot``, with "_" after the name while the documents have one of that name.
    """
    keyed = with_row_key(docs).withColumn("home", F.coalesce("doc_id", ROW_KEY))
    placed = sharding.with_shards(keyed, "home", {"shard": sharding.SHARDS})
    added = []
    for name in ("shard", "slot"):
        free = name
        while free in docs.columns:
            free += "_"
        added.append(F.col(name).alias(free))
    placed = sharding.with_slots(placed, "shard", [ROW_KEY])
    return placed.select(*restored(docs.columns), *added)


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
