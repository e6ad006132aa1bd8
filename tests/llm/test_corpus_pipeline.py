"""The corpus pipeline over the small tables: what each stage keeps."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from kitledger.llm.tables import keep
from kitledger.sources.tables import read_table


def test_stages(spark, sf):
    docs = read_table(spark, sf, "documents")
    columns, sizes = docs.columns, [docs.count()]
    odd = spark.createDataFrame([(10**9, None, "en", "s", 0), (10**9 + 1, "12 34", "en", "s", 5), (None, "some text", "en", "s", 9)], docs.schema)
    docs = docs.unionByName(odd).unionByName(docs.limit(3))
    for name, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, sf), "stage")
        sizes.append(docs.count())
        if name != "sharding":
            assert docs.columns == columns
        if name == "language identification":
            assert [r.text for r in docs.where("doc_id is null or doc_id >= 1000000000").collect()] == ["some text"]
    whole, recognised, distinct, clean, mixed, sharded = sizes
    assert whole - 10 <= recognised <= whole + 4
    assert 0.8 * whole < distinct < recognised and 0.9 * distinct < clean < distinct
    assert 0.8 * clean < mixed < 1.3 * clean and sharded == mixed
    rows = docs.groupBy("shard").agg(F.max("slot").alias("last"), F.count("*").alias("rows")).collect()
    assert all(r["last"] == r["rows"] - 1 for r in rows)


def test_texts_without_an_id_of_their_own_stay(spark, sf):
    docs = read_table(spark, sf, "documents")
    odd = docs.withColumn("doc_id", F.expr("case when doc_id % 3 > 0 then doc_id when doc_id % 2 = 0 then -1 end"))
    assert odd.where("doc_id is null").count() > 100 and odd.where("doc_id = -1").count() > 100
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs, odd = keep(stage(spark, docs, sf), "stage"), keep(stage(spark, odd, sf), "stage")
        assert odd.count() == docs.count(), name
    for name, stage in corpus_pipeline.STAGES[2:]:
        before, odd = odd.count(), keep(stage(spark, odd, sf), "stage")
        assert 0.8 * before < odd.count() < 1.3 * before, name
    for some in ("doc_id is null", "doc_id = -1"):
        assert odd.where(some).select("text").distinct().count() > 50
    assert odd.where("doc_id is null").select("shard").distinct().count() > 20


def test_columns_that_stages_use_themselves(spark, sf):
    names = ["score", "shard", "slot", "row_key", "copy", "home", "lang_pred", "ambiguous", "id", "others", "copies", "a.b"]
    docs = read_table(spark, sf, "documents")
    docs = docs.select("*", *[F.concat_ws(" ", F.lit(name), "doc_id").alias(name) for name in names])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, sf), "stage")
        assert docs.columns == columns + (["shard_", "slot_"] if name == "sharding" else [])
    wrong = " or ".join(f"`{name}` <> concat('{name} ', doc_id)" for name in names)
    assert docs.count() > 500 and docs.where(wrong).isEmpty()
