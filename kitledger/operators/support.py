"""Customer support: helpdesk tickets and satisfaction surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERSON_SCHEMA = "struct<id:long, email:string, name:string, firstname:string, lastname:string>"
TEAM_SCHEMA = "struct<id:long, name:string>"
TAGS_SCHEMA = "array<struct<name:string>>"
INTEGRATIONS_SCHEMA = "array<struct<name:string, address:string>>"
# Blank text: empty or only white space, Unicode separators included.
BLANK_PATTERN = r"^[\s\x0B\x{85}\p{Z}]*$"


def latest_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """The first row per key by ``order`` (a partial limit runs before the shuffle)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_tickets(tickets: DataFrame) -> DataFrame:
    """Per ticket id the row of the latest extract batch (then latest update, most messages)."""
    return latest_per_key(tickets, ["id"], [F.col("load_ts").desc(), F.col("updated_datetime").desc_nulls_last(),
                                            F.col("messages_count").desc()])


def current_surveys(surveys: DataFrame) -> DataFrame:
    """Per survey id the row of the latest load date (then the latest score time)."""
    return latest_per_key(surveys, ["id"], [F.col("load_date").desc(), F.col("scored_datetime").desc_nulls_last()])


def _names(json_col: str, schema: str, field: str):
    parsed = F.from_json(F.col(json_col), schema)
    return F.coalesce(F.transform(parsed, lambda x: x[field]), F.array().cast("array<string>"))


def ticket_extract(tickets: DataFrame) -> DataFrame:
    """Flatten customer, agent and team JSON to columns and collect tag and integration arrays.

    Parsing is row-wise (``from_json``), so after the choice of each ticket's
    latest row there is no further shuffle.  Tag and integration arrays keep
    their stored order and are independent of each other.
    """
    t = current_tickets(tickets)
    cust = F.from_json(F.col("customer"), PERSON_SCHEMA)
    agent = F.from_json(F.col("assignee_user"), PERSON_SCHEMA)
    team = F.from_json(F.col("assignee_team"), TEAM_SCHEMA)
    return t.select(
        "id",
        cust["id"].alias("customer_id"), cust["email"].alias("customer_email"), cust["name"].alias("customer_name"),
        cust["firstname"].alias("customer_firstname"), F.nullif(cust["lastname"], F.lit("")).alias("customer_lastname"),
        agent["id"].alias("agent_id"), agent["email"].alias("agent_email"), agent["name"].alias("agent_name"),
        agent["firstname"].alias("agent_firstname"), F.nullif(agent["lastname"], F.lit("")).alias("agent_lastname"),
        team["id"].alias("team_id"), team["name"].alias("team_name"),
        _names("tags", TAGS_SCHEMA, "name").alias("tags"),
        _names("integrations", INTEGRATIONS_SCHEMA, "name").alias("integration_names"),
        _names("integrations", INTEGRATIONS_SCHEMA, "address").alias("integration_addresses"))


def survey_detail(surveys: DataFrame, tickets: DataFrame) -> DataFrame:
    """Scored surveys joined to their tickets on ticket id and the ticket's JSON customer id."""
    s = current_surveys(surveys).filter(F.col("score").isNotNull())
    t = ticket_extract(tickets)
    first = F.get(F.col("integration_addresses"), 0)
    store = F.nullif(F.regexp_extract(first, r"^[A-Za-z][A-Za-z0-9+.-]*://([^./:?#]+)", 1), F.lit(""))
    return (s.join(t.withColumnRenamed("id", "ticket_id"), ["ticket_id", "customer_id"])
            .select(F.col("id").alias("survey_id"), "ticket_id", "customer_id", "score", "body_text",
                    "scored_datetime", "customer_name", "agent_name", store.alias("store")))


def survey_monthly_kpi(surveys: DataFrame) -> DataFrame:
    """Monthly satisfaction KPIs from each survey's latest load."""
    s = current_surveys(surveys).filter(F.col("score").isNotNull() & F.col("scored_datetime").isNotNull())
    month = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("scored_datetime")), "yyyy-MM")
    return (s.groupBy(month.alias("month"))
            .agg(F.avg("score").alias("avg_score"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"), F.count(F.lit(1)).alias("surveys"),
                 *[F.count(F.when(F.col("score") == k, 1)).alias(f"stars_{k}") for k in range(1, 6)]))


def is_blank(col) -> "F.Column":
    return col.rlike(BLANK_PATTERN)


def random_review(surveys: DataFrame, as_of=None, seed: int = 0, days: int = 90) -> DataFrame:
    """One repeatable pseudo-random five-star comment from the period.

    The pick is the candidate with the smallest MD5 of ``seed:id``; the
    top-1 is computed per partition and merged, so no full sort happens.
    """
    s = current_surveys(surveys)
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("scored_datetime")))
    end = s.agg(F.max(day)).scalar() if as_of is None else F.lit(str(as_of)).cast("date")
    cand = s.filter((F.col("score") == 5) & F.col("body_text").isNotNull() & ~is_blank(F.col("body_text"))
                    & (day >= F.date_sub(end, days)) & (day <= end))
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    return cand.orderBy(key).limit(1).select("id", "body_text", "scored_datetime")


def blank_comment_cleanup(surveys: DataFrame) -> DataFrame:
    """Every survey row with blank comments set to NULL (idempotent, row-wise)."""
    return surveys.select("id", "ticket_id", "customer_id", "score",
                          F.when(is_blank(F.col("body_text")), F.lit(None).cast("string"))
                          .otherwise(F.col("body_text")).alias("body_text"),
                          "load_date")
