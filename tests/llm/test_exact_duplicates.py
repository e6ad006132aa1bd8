"""Exact duplicates against whole-text comparison."""

from __future__ import annotations

import hashlib

import duckdb
from pyspark.sql import functions as F

from kitledger.llm.exact_duplicates import (EXACT_DUPLICATES_SQL, content_chunks, exact_duplicate_documents,
                                            exact_duplicates)


def test_documents_equal_whole_text_groups(spark, sf, matches_sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf}/documents.parquet')")
    matches_sql(exact_duplicate_documents(spark, sf), con, EXACT_DUPLICATES_SQL,
                ["doc_id", "keep_id", "group_size", "kept", "text_sha256"])


def test_odd_rows(spark):
    rows = [(5, None, 1), (3, "", 2), (7, " \n", 3), (8, " ", 3), (9, "a\x0bb", 1), (4, "a b", 1), (4, "a b", 1),
            (6, "a  b ", 1), (None, "a b", 1), (10, "a\u00a0b", 1), (11, "word " * 3000, 1), (12, "word\t" * 3000, 1)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, copies int")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=str) == sorted([
        (5, 3, 2, False), (3, 3, 2, True), (7, 7, 2, True), (8, 7, 2, False), (6, 6, 1, True),
        (9, 4, 4, False), (4, 4, 4, True), (4, 4, 4, False), (None, 4, 4, False), (10, 10, 1, True),
        (11, 11, 2, True), (12, 11, 2, False)], key=str)
    assert {r.text_sha256 for r in got if r.doc_id == 5} == {hashlib.sha256(b"").hexdigest()}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_chunks_follow_content(spark):
    words = [f"w{i}" for i in range(2000)]
    frame = spark.createDataFrame([(" ".join(words),), ("other start " + " ".join(words),)], "text string")
    plain, shifted = [r[0] for r in frame.select(content_chunks(F.col("text"), 50)).collect()]
    assert "\n ".join(plain).replace("\n", "") == " ".join(words)
    assert len(plain) > 10 and len(set(plain) & set(shifted)) >= len(plain) - 1
