"""Customer-support reports and table maintenance jobs, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitledger.operators import maintenance as mops
from kitledger.operators import support as ops
from kitledger.sources.store import TableStore
from kitledger.sources.tables import Tables

# Declared schema of a helpdesk batch as loaded into the ticket table.
TICKET_BATCH_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("created_datetime", T.TimestampType()),
    T.StructField("updated_datetime", T.TimestampType()),
    T.StructField("closed_datetime", T.TimestampType()),
    T.StructField("messages_count", T.LongType()),
    T.StructField("load_ts", T.TimestampNTZType(), metadata={"default": "current civil time in America/New_York"}),
])


def ticket_extract(spark: SparkSession, base: str) -> DataFrame:
    """Each ticket's customer, agent and team as columns, with tag and integration arrays."""
    return ops.ticket_extract(Tables(spark, base).tickets)


def survey_detail(spark: SparkSession, base: str) -> DataFrame:
    """Scored surveys with their ticket's customer, agent and store."""
    t = Tables(spark, base)
    return ops.survey_detail(t.surveys, t.tickets)


def survey_monthly_kpi(spark: SparkSession, base: str) -> DataFrame:
    """Monthly satisfaction KPIs."""
    return ops.survey_monthly_kpi(Tables(spark, base).surveys)


def random_review(spark: SparkSession, base: str) -> DataFrame:
    """One repeatable random five-star comment of the last 90 days (seed 0)."""
    return ops.random_review(Tables(spark, base).surveys)


def blank_comment_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Every survey row with blank comments set to NULL."""
    return ops.blank_comment_cleanup(Tables(spark, base).surveys)


def ticket_batches(tickets: DataFrame) -> tuple[DataFrame, DataFrame, F.Column]:
    """Split the extract into the production table before the newest batch and that batch.

    Of a ticket's rows in the batch the last updated stays.  Different rows
    that tie all stay, so that the merge can refuse them.
    """
    last = tickets.agg(F.max("load_ts")).scalar()
    order = [F.col("load_ts").desc(), F.col("updated_datetime").desc_nulls_last(), F.col("messages_count").desc()]
    target = (ops.latest_per_key(tickets.filter(F.col("load_ts") < last), ["id"], order)
              .withColumn("mod_ts", F.lit(None).cast("timestamp_ntz")))
    staged = (tickets.filter(F.col("load_ts") == last)
              .withColumn("_rank", F.rank().over(Window.partitionBy("id").orderBy(*order[1:])))
              .filter("_rank = 1").select(*TICKET_BATCH_SCHEMA.names).distinct())
    return target, staged, last


def upsert_tickets(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Merge the newest helpdesk batch into the production ticket table and publish it."""
    target, staged, last = ticket_batches(Tables(spark, base).tickets)
    batch = mops.conform_to_schema(staged, TICKET_BATCH_SCHEMA, {"load_ts": mops.new_york_now()})
    mops.one_row_per_key(batch, ["id"])
    merged = mops.upsert_tickets(target.select(*mops.TICKET_COLUMNS), batch, last)
    store = store or TableStore.default(spark, base)
    store.publish({"tickets_current": merged})
    return store.read("tickets_current")


def survey_batches(surveys: DataFrame) -> tuple[DataFrame, DataFrame, F.Column]:
    """The survey table before the latest load date, and that day's staged rows."""
    last = surveys.agg(F.max("load_date")).scalar()
    order = [F.col("load_date").desc(), F.col("scored_datetime").desc_nulls_last()]
    target = (ops.latest_per_key(surveys.filter(F.col("load_date") < last), ["id", "customer_id"], order)
              .withColumn("mod_date", F.lit(None).cast("date")))
    staged = ops.latest_per_key(surveys.filter(F.col("load_date") == last), ["id", "customer_id"], order[1:])
    return target, staged, last


def upsert_surveys(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Merge the latest load date's staged surveys into the production survey table and publish it."""
    target, staged, last = survey_batches(Tables(spark, base).surveys)
    merged = mops.upsert_surveys(target.select(*mops.SURVEY_COLUMNS), staged, last)
    store = store or TableStore.default(spark, base)
    store.publish({"surveys_current": merged})
    return store.read("surveys_current")


def promote_ticket_table(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Publish the ticket extract as the production table with audit columns and declared defaults."""
    evolved = mops.evolve_table(Tables(spark, base).tickets, {"mod_ts": "timestamp_ntz", "from_agent": "boolean"},
                                {"mod_ts": "NULL", "load_ts": "current civil time in America/New_York"})
    store = store or TableStore.default(spark, base)
    store.publish({"tickets_prod": evolved})
    return store.read("tickets_prod")


_PERSON = "customer"

TICKET_EXTRACT_SQL = """
WITH t AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts DESC, updated_datetime DESC NULLS LAST,
                                                   messages_count DESC) = 1
)
SELECT id,
  TRY_CAST(json_extract_string(customer, '$.id') AS BIGINT) AS customer_id,
  json_extract_string(customer, '$.email') AS customer_email,
  json_extract_string(customer, '$.name') AS customer_name,
  json_extract_string(customer, '$.firstname') AS customer_firstname,
  nullif(json_extract_string(customer, '$.lastname'), '') AS customer_lastname,
  TRY_CAST(json_extract_string(assignee_user, '$.id') AS BIGINT) AS agent_id,
  json_extract_string(assignee_user, '$.email') AS agent_email,
  json_extract_string(assignee_user, '$.name') AS agent_name,
  json_extract_string(assignee_user, '$.firstname') AS agent_firstname,
  nullif(json_extract_string(assignee_user, '$.lastname'), '') AS agent_lastname,
  TRY_CAST(json_extract_string(assignee_team, '$.id') AS BIGINT) AS team_id,
  json_extract_string(assignee_team, '$.name') AS team_name,
  coalesce(list_transform(from_json(tags, '[{"name":"VARCHAR"}]'), lambda x: x.name), []::VARCHAR[]) AS tags,
  coalesce(list_transform(from_json(integrations, '[{"name":"VARCHAR","address":"VARCHAR"}]'), lambda x: x.name),
           []::VARCHAR[]) AS integration_names,
  coalesce(list_transform(from_json(integrations, '[{"name":"VARCHAR","address":"VARCHAR"}]'), lambda x: x.address),
           []::VARCHAR[]) AS integration_addresses
FROM t
"""

CURRENT_SURVEYS_CTE = """
cs AS (
  SELECT * FROM surveys
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, scored_datetime DESC NULLS LAST) = 1
)"""

SURVEY_DETAIL_SQL = f"""
WITH {CURRENT_SURVEYS_CTE}, te AS ({TICKET_EXTRACT_SQL})
SELECT s.id AS survey_id, s.ticket_id, s.customer_id, s.score, s.body_text, s.scored_datetime,
  te.customer_name, te.agent_name,
  nullif(regexp_extract(te.integration_addresses[1], '^[A-Za-z][A-Za-z0-9+.-]*://([^./:?#]+)', 1), '') AS store
FROM cs s JOIN te ON te.id = s.ticket_id AND te.customer_id = s.customer_id
WHERE s.score IS NOT NULL
"""

SURVEY_MONTHLY_KPI_SQL = f"""
WITH {CURRENT_SURVEYS_CTE}
SELECT strftime(timezone('UTC', scored_datetime), '%Y-%m') AS month, avg(score) AS avg_score,
  min(score) AS min_score, max(score) AS max_score, count(*) AS surveys,
  count(CASE WHEN score = 1 THEN 1 END) AS stars_1, count(CASE WHEN score = 2 THEN 1 END) AS stars_2,
  count(CASE WHEN score = 3 THEN 1 END) AS stars_3, count(CASE WHEN score = 4 THEN 1 END) AS stars_4,
  count(CASE WHEN score = 5 THEN 1 END) AS stars_5
FROM cs WHERE score IS NOT NULL AND scored_datetime IS NOT NULL GROUP BY 1
"""

_BLANK = r"regexp_matches(body_text, '^[\s\x0B\x{85}\p{Z}]*$')"

RANDOM_REVIEW_SQL = f"""
WITH {CURRENT_SURVEYS_CTE},
e AS (SELECT max(CAST(timezone('UTC', scored_datetime) AS DATE)) AS d FROM cs)
SELECT id, body_text, scored_datetime FROM cs, e
WHERE score = 5 AND body_text IS NOT NULL AND NOT {_BLANK}
  AND CAST(timezone('UTC', scored_datetime) AS DATE) BETWEEN e.d - INTERVAL 90 DAY AND e.d
ORDER BY md5('0:' || CAST(id AS VARCHAR)) LIMIT 1
"""

BLANK_COMMENT_CLEANUP_SQL = f"""
SELECT id, ticket_id, customer_id, score, CASE WHEN {_BLANK} THEN NULL ELSE body_text END AS body_text, load_date
FROM surveys
"""

UPSERT_TICKETS_SQL = """
WITH last AS (SELECT max(load_ts) AS m FROM tickets),
tgt AS (
  SELECT t.* FROM tickets t, last WHERE t.load_ts < last.m
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts DESC, updated_datetime DESC NULLS LAST,
                                                   messages_count DESC) = 1
),
stg AS (
  SELECT t.* FROM tickets t, last WHERE t.load_ts = last.m
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_datetime DESC NULLS LAST, messages_count DESC) = 1
),
j AS (
  SELECT t.id AS tid, s.id AS sid, t.updated_datetime IS DISTINCT FROM s.updated_datetime AS diff,
    t.status AS t_status, s.status AS s_status, t.customer AS t_customer, s.customer AS s_customer,
    t.subject AS t_subject, s.subject AS s_subject, t.tags AS t_tags, s.tags AS s_tags,
    t.created_datetime AS t_created, s.created_datetime AS s_created,
    t.updated_datetime AS t_updated, s.updated_datetime AS s_updated,
    t.closed_datetime AS t_closed, s.closed_datetime AS s_closed,
    t.messages_count AS t_mc, s.messages_count AS s_mc, t.load_ts AS t_load, s.load_ts AS s_load
  FROM tgt t FULL OUTER JOIN stg s ON t.id = s.id
)
SELECT coalesce(tid, sid) AS id,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_status ELSE t_status END AS status,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_customer ELSE t_customer END AS customer,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_subject ELSE t_subject END AS subject,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_tags ELSE t_tags END AS tags,
  CASE WHEN tid IS NULL THEN s_created ELSE t_created END AS created_datetime,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_updated ELSE t_updated END AS updated_datetime,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_closed ELSE t_closed END AS closed_datetime,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_mc ELSE t_mc END AS messages_count,
  CASE WHEN tid IS NULL THEN s_load ELSE t_load END AS load_ts,
  CASE WHEN tid IS NOT NULL AND sid IS NOT NULL AND diff THEN (SELECT m FROM last) END AS mod_ts
FROM j
"""

UPSERT_SURVEYS_SQL = """
WITH last AS (SELECT max(load_date) AS m FROM surveys),
tgt AS (
  SELECT s.* FROM surveys s, last WHERE s.load_date < last.m
  QUALIFY row_number() OVER (PARTITION BY id, customer_id ORDER BY load_date DESC, scored_datetime DESC NULLS LAST) = 1
),
stg AS (
  SELECT s.* FROM surveys s, last WHERE s.load_date = last.m
  QUALIFY row_number() OVER (PARTITION BY id, customer_id ORDER BY scored_datetime DESC NULLS LAST) = 1
),
j AS (
  SELECT t.id AS tid, s.id AS sid, t.customer_id AS tc, s.customer_id AS sc,
    (t.sent_datetime IS DISTINCT FROM s.sent_datetime OR t.scored_datetime IS DISTINCT FROM s.scored_datetime
     OR t.should_send_datetime IS DISTINCT FROM s.should_send_datetime) AS diff,
    t.ticket_id AS t_ticket, s.ticket_id AS s_ticket, t.score AS t_score, s.score AS s_score,
    t.body_text AS t_body, s.body_text AS s_body, t.sent_datetime AS t_sent, s.sent_datetime AS s_sent,
    t.scored_datetime AS t_scored, s.scored_datetime AS s_scored,
    t.should_send_datetime AS t_should, s.should_send_datetime AS s_should,
    t.load_date AS t_load, s.load_date AS s_load
  FROM tgt t FULL OUTER JOIN stg s ON t.id = s.id AND t.customer_id = s.customer_id
)
SELECT coalesce(tid, sid) AS id, coalesce(tc, sc) AS customer_id,
  CASE WHEN tid IS NULL THEN s_ticket ELSE t_ticket END AS ticket_id,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_score ELSE t_score END AS score,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_body ELSE t_body END AS body_text,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_sent ELSE t_sent END AS sent_datetime,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_scored ELSE t_scored END AS scored_datetime,
  CASE WHEN tid IS NULL OR (sid IS NOT NULL AND diff) THEN s_should ELSE t_should END AS should_send_datetime,
  CASE WHEN tid IS NULL THEN s_load ELSE t_load END AS load_date,
  CASE WHEN tid IS NOT NULL AND sid IS NOT NULL AND diff THEN (SELECT m FROM last) END AS mod_date
FROM j
"""
