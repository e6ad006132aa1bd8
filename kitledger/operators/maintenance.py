"""Table maintenance: upserts, update-only patches, conditional updates and schema changes.

Parquet tables take no MERGE or UPDATE, so each operation computes the next
state of the table as a DataFrame (a keyed full outer or left join, with no
row-by-row work); callers write it as a new version and switch to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitledger.functions.dates import NEW_YORK, instant_to_zone

TICKET_COLUMNS = ["id", "status", "customer", "subject", "tags", "created_datetime", "updated_datetime",
                  "closed_datetime", "messages_count", "load_ts", "mod_ts"]
SURVEY_COLUMNS = ["id", "customer_id", "ticket_id", "score", "body_text", "sent_datetime", "scored_datetime",
                  "should_send_datetime", "load_date", "mod_date"]


def distinct_from(a: Column, b: Column) -> Column:
    """NULL-safe inequality: a change from or to NULL counts."""
    return ~a.eqNullSafe(b)


def upsert_series(target: DataFrame, staged: DataFrame, key: list[str]) -> DataFrame:
    """Unconditional upsert: staged rows replace target rows with the same key; new keys are added."""
    return target.join(staged.select(*key), key, "left_anti").unionByName(staged).select(*target.columns)


def latest_quotes(loads: DataFrame) -> DataFrame:
    """One row per ``quote_date``: that of the latest load, of the highest id if a load has several."""
    return (loads.groupBy("quote_date").agg(F.max_by(F.struct(*loads.columns), F.struct("load_date", "id")).alias("quote"))
            .select("quote.*"))


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Give a batch the declared columns and types; missing columns and NULLs take the defaults.

    A column that cannot be cast raises (ANSI casts), which rejects the batch.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
            if field.name in defaults:
                c = F.coalesce(c, defaults[field.name].cast(field.dataType))
        else:
            c = defaults.get(field.name, F.lit(None)).cast(field.dataType)
        cols.append(c.alias(field.name, metadata=field.metadata))
    return df.select(*cols)


def new_york_now() -> Column:
    """Current civil time in New York (the default of batch load times)."""
    return instant_to_zone(F.current_timestamp(), NEW_YORK)


def one_row_per_key(staged: DataFrame, key: list[str]) -> None:
    """Raise when a staged batch still holds two distinct rows for one key."""
    dup = staged.distinct().groupBy(*key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"staged batch has several distinct rows for key {dup[0].asDict()}")


def upsert_tickets(target: DataFrame, staged: DataFrame, now: Column) -> DataFrame:
    """Merge a helpdesk batch into the ticket table, keyed on ``id``.

    A matched ticket takes the staged values when ``updated_datetime``
    differs (NULL-safely, even when older); it keeps its ``created_datetime``
    and ``load_ts`` and gets ``mod_ts = now``.  New ids are inserted with
    ``mod_ts`` NULL; target rows not in the batch stay.
    """
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in TICKET_COLUMNS], F.lit(True).alias("_t"))
    s = staged.select(*[F.col(c).alias(f"s_{c}") for c in TICKET_COLUMNS if c != "mod_ts"], F.lit(True).alias("_s"))
    j = t.join(s, F.col("t_id") == F.col("s_id"), "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    new = F.col("_t").isNull()
    change = matched & distinct_from(F.col("t_updated_datetime"), F.col("s_updated_datetime"))
    out = []
    for c in TICKET_COLUMNS:
        if c == "mod_ts":
            v = (F.when(new, F.lit(None).cast("timestamp_ntz")).when(change, now.cast("timestamp_ntz"))
                 .otherwise(F.col("t_mod_ts")))
        elif c in ("created_datetime", "load_ts", "id"):
            v = F.when(new, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            v = F.when(new | change, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(v.alias(c))
    return j.select(*out)


def upsert_surveys(target: DataFrame, staged: DataFrame, as_of: Column) -> DataFrame:
    """Merge staged survey rows into the survey table, keyed on (id, customer_id).

    A matched row takes the staged score, comment and times when any of the
    sent, scored or should-send times differs NULL-safely; then
    ``mod_date = as_of`` while ``load_date`` stays.  New keys are inserted
    with their own load date and ``mod_date`` NULL.
    """
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in SURVEY_COLUMNS], F.lit(True).alias("_t"))
    s = staged.select(*[F.col(c).alias(f"s_{c}") for c in SURVEY_COLUMNS if c != "mod_date"],
                      F.lit(True).alias("_s"))
    cond = (F.col("t_id") == F.col("s_id")) & (F.col("t_customer_id") == F.col("s_customer_id"))
    j = t.join(s, cond, "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    new = F.col("_t").isNull()
    change = matched & (distinct_from(F.col("t_sent_datetime"), F.col("s_sent_datetime"))
                        | distinct_from(F.col("t_scored_datetime"), F.col("s_scored_datetime"))
                        | distinct_from(F.col("t_should_send_datetime"), F.col("s_should_send_datetime")))
    updated = {"score", "body_text", "sent_datetime", "scored_datetime", "should_send_datetime"}
    out = []
    for c in SURVEY_COLUMNS:
        if c == "mod_date":
            v = (F.when(new, F.lit(None).cast("date")).when(change, as_of.cast("date"))
                 .otherwise(F.col("t_mod_date")))
        elif c in updated:
            v = F.when(new | change, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            v = F.when(new, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(v.alias(c))
    return j.select(*out)


def patch_from_corrections(target: DataFrame, fixes: DataFrame, on: list[str], columns: list[str]) -> DataFrame:
    """Update-only merge: matching rows take the fixes' values of ``columns`` (NULL included).

    Rows without a fix stay; fixes without a target row are not inserted.
    Fixes must be unique per key (checked by the caller's schema or data).
    """
    f = fixes.select(*on, *[F.col(c).alias(f"_fix_{c}") for c in columns], F.lit(True).alias("_matched"))
    j = target.join(f, on, "left")
    return j.select(*[F.when(F.col("_matched"), F.col(f"_fix_{c}")).otherwise(F.col(c)).alias(c)
                      if c in columns else F.col(c) for c in target.columns])


def repair_column_type(df: DataFrame, column: str) -> DataFrame:
    """Rewrite a numeric flag column as boolean: positive is true, everything else (NULL too) false."""
    return df.withColumn(column, F.coalesce(F.col(column) > 0, F.lit(False)))


def evolve_table(df: DataFrame, added: dict[str, str], defaults: dict[str, str]) -> DataFrame:
    """Add audit columns (NULL on existing rows) and record column defaults in the schema metadata.

    Defaults apply to rows inserted later (see ``conform_to_schema``); the
    metadata travels with the Parquet schema.
    """
    out = df
    for name, dtype in added.items():
        out = out.withColumn(name, F.lit(None).cast(dtype))
    for name, default in defaults.items():
        out = out.withMetadata(name, {"default": default})
    return out
