"""Support reports and table maintenance against reference SQL and built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kitledger.operators import maintenance as mops
from kitledger.operators import support as ops
from kitledger.plans import maintenance
from kitledger.plans import support as plans
from kitledger.sources.store import TableStore

CASES = [
    (plans.ticket_extract, plans.TICKET_EXTRACT_SQL),
    (plans.survey_detail, plans.SURVEY_DETAIL_SQL),
    (plans.survey_monthly_kpi, plans.SURVEY_MONTHLY_KPI_SQL),
    (plans.random_review, plans.RANDOM_REVIEW_SQL),
    (plans.blank_comment_cleanup, plans.BLANK_COMMENT_CLEANUP_SQL),
]

STORE_CASES = [
    (plans.upsert_tickets, plans.UPSERT_TICKETS_SQL),
    (plans.upsert_surveys, plans.UPSERT_SURVEYS_SQL),
    (maintenance.upsert_series, maintenance.UPSERT_SERIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, matches_sql, query, sql):
    matches_sql(query(spark, sf), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, duck_odd, matches_sql, query, sql):
    matches_sql(query(spark, odd), duck_odd, sql, nonempty=False)


@pytest.mark.parametrize("query,sql", STORE_CASES, ids=[c[0].__name__ for c in STORE_CASES])
def test_upserts_match_reference_sql(spark, sf, odd, duck, duck_odd, matches_sql, tmp_path, query, sql):
    matches_sql(query(spark, sf, TableStore(spark, str(tmp_path / "a"))), duck, sql)
    matches_sql(query(spark, odd, TableStore(spark, str(tmp_path / "b"))), duck_odd, sql, nonempty=False)


def test_cleanup_is_idempotent(spark, odd):
    once = ops.blank_comment_cleanup(plans.Tables(spark, odd).surveys)
    twice = ops.blank_comment_cleanup(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_blank_pattern_handles_unicode_spaces(spark):
    # Made-up comments for the test: blanks in several white-space forms.
    df = spark.createDataFrame([(" \t\n",), (" 　",), ("",), ("ok",), (None,)], "b string")
    got = [r.x for r in df.select(ops.is_blank(F.col("b")).alias("x")).collect()]
    assert got == [True, True, True, False, None]


def test_ticket_rerun_changes_nothing(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(1, "open", "{}", "s", "[]", t, t, None, 1, dt.datetime(2024, 1, 2), None)]
    schema = ("id long, status string, customer string, subject string, tags string, created_datetime timestamp, "
              "updated_datetime timestamp, closed_datetime timestamp, messages_count long, load_ts timestamp_ntz, "
              "mod_ts timestamp_ntz")
    target = spark.createDataFrame(rows, schema)
    staged = spark.createDataFrame(
        [(1, "closed", "{}", "s", "[]", t, None, None, 2, dt.datetime(2024, 1, 3)),
         (2, "open", "{}", "n", "[]", t, t, None, 1, dt.datetime(2024, 1, 3))],
        "id long, status string, customer string, subject string, tags string, created_datetime timestamp, "
        "updated_datetime timestamp, closed_datetime timestamp, messages_count long, load_ts timestamp_ntz")
    now = F.lit(dt.datetime(2024, 1, 3)).cast("timestamp_ntz")
    once = mops.upsert_tickets(target, staged, now)
    got = {r.id: r for r in once.collect()}
    assert got[1].status == "closed" and got[1].load_ts == dt.datetime(2024, 1, 2)
    assert got[1].mod_ts == dt.datetime(2024, 1, 3) and got[2].mod_ts is None
    twice = mops.upsert_tickets(once, staged, now)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_duplicate_staged_rows_are_rejected(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "id long, status string")
    with pytest.raises(ValueError):
        mops.one_row_per_key(df, ["id"])


def test_promote_records_defaults(spark, sf, tmp_path):
    out = plans.promote_ticket_table(spark, sf, TableStore(spark, str(tmp_path / "s")))
    fields = {f.name: f for f in out.schema.fields}
    assert fields["mod_ts"].metadata.get("default") == "NULL"
    assert "default" in fields["load_ts"].metadata
    assert out.filter(F.col("mod_ts").isNotNull() | F.col("from_agent").isNotNull()).count() == 0
    assert out.count() == plans.Tables(spark, sf).tickets.count()


def test_repair_and_patch(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, None)], "k long, f double")
    assert [r.f for r in mops.repair_column_type(df, "f").orderBy("k").collect()] == [True, False, False]
    fixes = spark.createDataFrame([(1, None), (9, 5.0)], "k long, f double")
    patched = mops.patch_from_corrections(df, fixes, ["k"], ["f"]).orderBy("k").collect()
    assert [(r.k, r.f) for r in patched] == [(1, None), (2, 0.0), (3, None)]


def test_patch_company_names_matches_sql(spark, sf, duck, matches_sql):
    matches_sql(maintenance.patch_from_corrections(spark, sf), duck, maintenance.PATCH_FROM_CORRECTIONS_SQL)


def test_tied_ticket_rows_are_refused(spark, sf):
    tickets = plans.Tables(spark, sf).tickets
    last = tickets.agg(F.max("load_ts")).first()[0]
    one = tickets.filter(F.col("load_ts") == last).limit(1)
    tied = tickets.unionByName(one.withColumn("subject", F.lit("made up for the test")))
    staged = plans.ticket_batches(tied)[1]
    with pytest.raises(ValueError):
        plans.mops.one_row_per_key(staged, ["id"])


def test_quotes_follow_weekly_loads(spark, tmp_path):
    day = lambda n: dt.date(2024, 1, n)
    columns = "id long, quote_date date, close double, load_date date"
    loads = [(1, day(2), 10.0, day(6)), (2, day(3), 11.0, day(6)),
             (3, day(3), None, day(13)), (4, day(8), 12.0, day(13)),  # a correction without a value
             (5, day(8), 12.5, day(13)), (6, day(2), 10.5, day(20))]
    base, store = str(tmp_path), TableStore(spark, str(tmp_path / "store"))
    # The second load arrives in two parts.
    for known, want in ((2, {2: 10.0, 3: 11.0}), (4, {2: 10.0, 3: None, 8: 12.0}), (5, {2: 10.0, 3: None, 8: 12.5}),
                        (6, {2: 10.5, 3: None, 8: 12.5}), (6, {2: 10.5, 3: None, 8: 12.5})):
        spark.createDataFrame(loads[:known], columns).write.mode("overwrite").parquet(f"{base}/daily_index.parquet")
        rows = maintenance.upsert_series(spark, base, store).collect()
        assert {r.quote_date.day: r.close for r in rows} == want and len(rows) == len(want)
