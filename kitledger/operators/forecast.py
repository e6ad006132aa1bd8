"""Demand forecasts: the weekly forecast upload, its stage, horizon and velocity, and a per-SKU model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitledger.functions.dates import NEW_YORK, instant_to_zone, iso_period, lit_date
from kitledger.session import scratch_root

STAGE_COLUMNS = ["company_name", "product_code", "week_num", "qty", "week_period", "run_date", "active",
                 "mqty", "confidency_level", "previous_actual", "sid"]
# Declared schema of the weekly forecast upload file.
UPLOAD_SCHEMA = ("sku string, week long, qty double, week_period long, run_date date, mqty double, "
                 "confidence_level double, ltm26 double, sync_id long")


def latest_forecast_revision(uploads: DataFrame) -> DataFrame:
    """The last upload per (SKU as stored, week number) and how many uploads revised it.

    One aggregate per key: ``max_by`` picks the latest run date (then sync id,
    then week period) and the distinct run dates are counted, with partial
    aggregation before the shuffle.
    """
    rows = uploads.distinct()
    # Equal (run date, sync id, period) rows are ordered by their values too, so the pick is repeatable.
    low = F.lit(float("-inf"))
    pick = F.struct("run_date", "sync_id", "week_period", "qty", F.coalesce("mqty", low).alias("m"),
                    F.coalesce("confidence_level", low).alias("c"))
    best = F.max_by(F.struct("week_period", "run_date", "qty", "mqty", "confidence_level", "sync_id"), pick)
    return (rows.groupBy("sku", "week")
            .agg(best.alias("b"), F.countDistinct("run_date").alias("revision"))
            .select("sku", "week", "b.week_period", "b.run_date", "b.qty", "b.mqty", "b.confidence_level",
                    "b.sync_id", "revision"))


def upload_to_stage(upload: DataFrame, company_name: str, active: bool, run_date=None) -> DataFrame:
    """Upload rows renamed to stage columns."""
    rd = F.col("run_date") if run_date is None else lit_date(run_date)
    return upload.select(F.lit(company_name).alias("company_name"), F.col("sku").alias("product_code"),
                         F.col("week").alias("week_num"), "qty", "week_period", rd.alias("run_date"),
                         F.lit(active).alias("active"), "mqty",
                         F.col("confidence_level").alias("confidency_level"),
                         F.col("ltm26").alias("previous_actual"), F.col("sync_id").alias("sid"))


def refresh_forecast_stage(stage: DataFrame, upload: DataFrame, company_name: str = "Alder Home Co",
                           run_date=None) -> DataFrame:
    """Retire every staged row and append the upload as the active version (exactly its rows are active)."""
    retired = stage.select(*[F.lit(False).alias(c) if c == "active" else F.col(c) for c in STAGE_COLUMNS])
    return retired.unionByName(upload_to_stage(upload, company_name, True, run_date))


def horizon_bounds(stage: DataFrame, as_of, weeks: int = 13):
    """Start and end ISO periods of the horizon as scalar-subquery columns."""
    a = lit_date(as_of)
    start = iso_period(a)
    last = stage.filter(F.col("active")).agg(F.max("week_period")).scalar()
    end = F.least(iso_period(F.date_add(a, 7 * weeks)), last)
    return start, end


def forecast_horizon(stage: DataFrame, as_of="2024-06-30", weeks: int = 13) -> DataFrame:
    """Active stage rows from the current ISO week to 13 weeks on (or the last period there is)."""
    start, end = horizon_bounds(stage, as_of, weeks)
    return (stage.filter(F.col("active") & (F.col("week_period") >= start) & (F.col("week_period") <= end))
            .select("company_name", "product_code", "week_num", F.col("mqty").alias("qty"), "week_period",
                    "run_date", "active", lit_date(as_of).alias("pd")))


def forecast_velocity(stage: DataFrame, as_of="2024-06-30", weeks: int = 13) -> DataFrame:
    """Per SKU total forecast over the horizon and its daily average over (periods - 1) weeks."""
    start, end = horizon_bounds(stage, as_of, weeks)
    horizon = forecast_horizon(stage, as_of, weeks)
    w = (horizon.agg(F.countDistinct("week_period")).scalar() - 1).cast("long")
    return (horizon.groupBy("product_code").agg(F.sum("qty").alias("total"))
            .select("product_code", "total",
                    F.when(w != 0, F.round(F.col("total") / (7 * w), 3)).alias("daily_avg"),
                    start.alias("start_period"), end.cast("long").alias("end_period"),
                    w.alias("weeks_considered"),
                    F.concat(start.cast("string"), F.lit("-"), end.cast("string")).alias("label")))


def seasonal_indices(uploads: DataFrame) -> DataFrame:
    """Seasonal index per SKU and week: the week's forecast over the SKU's mean weekly forecast (latest upload)."""
    latest = uploads.agg(F.max("run_date")).scalar()
    rows = uploads.filter(F.col("run_date") == latest).select("sku", "week", "week_period", "qty").distinct()
    mean = rows.groupBy("sku").agg(F.avg("qty").alias("_m"))
    return (rows.join(mean, "sku")
            .select("sku", "week", "week_period",
                    F.round(F.try_divide(F.col("qty"), F.col("_m")), 3).alias("szn_index"))
            .filter(F.col("szn_index").isNotNull()))


def seasonal_index_summary(indices: DataFrame) -> DataFrame:
    """Per SKU the first week of each distinct seasonal index, in one line of text.

    The text reads like "2024-W27 +15.0%; 2024-W30 -3.2%": how far the week
    lies above or below the SKU's average week, in order of time.
    """
    first = indices.groupBy("sku", "szn_index").agg(F.min("week_period").alias("period"))
    year, week = F.floor(F.col("e.period") / 100), F.col("e.period") % 100
    entry = F.format_string("%d-W%02d %+.1f%%", year, week, (F.col("e.szn_index") - 1) * 100)
    return (first.select("sku", F.struct("period", "szn_index").alias("e")).select("sku", "e", entry.alias("text"))
            .groupBy("sku").agg(F.array_sort(F.collect_list(F.struct("e", "text"))).alias("entries"))
            .select("sku", F.array_join("entries.text", "; ").alias("summary")))


def active_forecasts(headers: DataFrame, lines: DataFrame, start, end, today, now_ts=None) -> DataFrame:
    """All ``lines`` (by forecast name) of confirmed inventory forecasts, when ``today`` lies between ``start`` and ``end``.

    The run time is the New York civil time of ``now_ts`` (default: the
    current instant).  The date test uses the parameters, not each
    forecast's own dates.
    """
    now = instant_to_zone(F.current_timestamp() if now_ts is None else F.lit(now_ts), NEW_YORK)
    keep = (F.col("state") == "confirmed") & lit_date(today).between(lit_date(start), lit_date(end))
    return (headers.filter(keep).join(lines, "name")
            .select(now.alias("run_time"), "name", "state", "start_date", "end_date", "create_user_name",
                    "write_user_name", "warehouse_name", *[c for c in lines.columns if c != "name"]))


# --- per-SKU demand model ----------------------------------------------------

FORECAST_SCHEMA = "product_code string, day date, forecast double, low double, high double, model string"
# Weight of "tomorrow is an average day" against what the history shows, in days of history.
SHRINKAGE = 5.0


def _ar_forecast(y: np.ndarray, horizon: int, p: int = 7) -> np.ndarray:
    """Forecast by an autoregression on the last ``p`` days around the mean.

    Ridge regression draws the coefficients towards 0, so a short history
    gives nearly its mean and a long one whatever it supports.
    """
    mean, spread = y.mean(), y.std() or 1.0
    z = np.concatenate([np.zeros(p), (y - mean) / spread])
    lags = np.lib.stride_tricks.sliding_window_view(z, p)
    past, target = lags[p:-1], z[2 * p:]
    coef = np.linalg.solve(past.T @ past + SHRINKAGE * np.eye(p), past.T @ target)
    recent = list(z[-p:])
    for _ in range(horizon):
        recent.append(float(np.dot(coef, recent[-p:])))
    return mean + spread * np.array(recent[p:])


def _intermittent_forecast(y: np.ndarray, horizon: int, chance_weight: float = 0.02, size_weight: float = 0.1) -> np.ndarray:
    """Forecast for products that sell on few days: how likely a sale is, times how large one is.

    Both are exponentially weighted means, the size over days with sales
    only, so a long time without sales lowers the forecast bit by bit.
    """
    def recent_mean(values: np.ndarray, weight: float) -> float:
        weights = weight * (1 - weight) ** np.arange(len(values))[::-1]
        return float(weights @ values + (1 - weights.sum()) * values.mean())

    sold = y > 0
    return np.full(horizon, recent_mean(sold.astype(float), chance_weight) * recent_mean(y[sold], size_weight) if sold.any() else 0.0)


# Demand models by name; a history too short for a backtest takes the first.
MODELS = {"autoregression": _ar_forecast, "intermittent": _intermittent_forecast}
BACKTESTS = 3


def _backtest(y: np.ndarray, horizon: int, model) -> list[np.ndarray]:
    """Forecast errors of the last periods of ``horizon`` days, each forecast from the days before it alone."""
    cuts = [len(y) - horizon * k for k in range(BACKTESTS, 0, -1)]
    return [np.maximum(model(y[:cut], horizon), 0.0) - y[cut:cut + horizon] for cut in cuts if cut >= 2 * horizon]


def _weekly_error(errors: list[np.ndarray]) -> float:
    return sum(abs(part.sum()) for error in errors for part in np.array_split(error, max(1, len(error) // 7)))


def _fit_group(horizon: int, models: tuple[str, ...]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        last, y = pdf["day"].iloc[-1], pdf["adjusted"].to_numpy(dtype=float)
        errors = {name: _backtest(y, horizon, MODELS[name]) for name in models}
        chosen = min(models, key=lambda name: _weekly_error(errors[name]))
        days = np.maximum(MODELS[chosen](y, horizon), 0.0)
        # Nine in ten days lie within the range; errors are forecast less demand.  The range also spans what
        # was usual in those days: where most sell nothing, the next day may as well.
        past = np.concatenate(errors[chosen]) if errors[chosen] else y.mean() - y
        usual = np.quantile(y[-len(past):], [0.05, 0.95])
        low, high = np.minimum(days - np.quantile(past, 0.95), usual[0]), np.maximum(days - np.quantile(past, 0.05), usual[1])
        return pd.DataFrame({"product_code": pdf["product_code"].iloc[0], "day": [last + dt.timedelta(days=i + 1) for i in range(horizon)],
                             "forecast": days, "low": np.clip(low, 0.0, days), "high": np.maximum(high, days), "model": chosen})
    return fit


def demand_forecast(series: DataFrame, holiday_dates: DataFrame, as_of="2024-06-30", horizon: int = 28,
                    spike_sd: float = 3.0, models: tuple[str, ...] = tuple(MODELS)) -> DataFrame:
    """Per-SKU daily demand forecast with quarterly and holiday effects and clipped spikes.

    Spark fills the missing days of each SKU's history with 0, clips spikes
    above mean + ``spike_sd`` standard deviations, and estimates a quarterly
    factor per SKU and one holiday factor.  Each SKU's adjusted days, at most
    one row per calendar day, then go to one ``applyInPandas`` group.  There the
    last three periods of ``horizon`` days are forecast from the days before
    them by each of ``models``, and the one with the least weekly error
    makes the forecast: an autoregression, or a model of rare sales for
    products that sell nothing on most days.  ``low`` and ``high`` bound nine in
    ten days according to those trials.  All are re-scaled by the factors of
    the future days.  This approximates a seasonal ARIMA; it is not a
    numerical match for any hosted model.

    The day grid is hash-partitioned by SKU once; per-SKU and per-quarter
    statistics are windows over that partitioning, and the scored grid is
    checkpointed once, so the input series is computed a single time for
    all consumers.  The fit input is hash-partitioned by SKU into the
    session's shuffle partition count: a fixed count, so adaptive execution
    does not merge the compute-heavy fits into a few tasks because their
    input is small.  A SKU's grid rows are bounded by the days since its
    first sale.
    """
    spark = series.sparkSession
    scratch_root(spark)
    a = lit_date(as_of)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One row per SKU is small, so the grid it explodes into is spread
    # explicitly instead of inheriting a partition count sized for the
    # aggregate's output.
    first = (series.groupBy("product_code").agg(F.min("day").alias("_first"))
             .repartition(parts, "product_code"))
    grid = first.select("product_code", F.explode(F.sequence(F.col("_first"), a)).alias("day"))
    hol = holiday_dates.select(F.col("dates").alias("day")).distinct().withColumn("_hol", F.lit(True))
    filled = (grid.join(series.select("product_code", "day", "sales"), ["product_code", "day"], "left")
              .join(F.broadcast(hol), "day", "left")
              .select("product_code", "day", F.coalesce(F.col("sales"), F.lit(0.0)).alias("sales"),
                      F.coalesce(F.col("_hol"), F.lit(False)).alias("holiday"))
              .repartition(parts, "product_code"))
    per_sku = Window.partitionBy("product_code")
    per_quarter = Window.partitionBy("product_code", "q")
    mean = F.avg("sales").over(per_sku)
    cap = mean + spike_sd * F.coalesce(F.stddev_pop("sales").over(per_sku), F.lit(0.0))
    scored = (filled.withColumn("_mean", mean)
              .withColumn("clean", F.least(F.col("sales"), cap))
              .withColumn("q", F.quarter("day"))
              .withColumn("qf", F.coalesce(F.try_divide(F.avg("clean").over(per_quarter), F.col("_mean")),
                                           F.lit(1.0)))
              .withColumn("qf", F.when(F.col("qf") > 0, F.col("qf")).otherwise(F.lit(1.0)))
              .select("product_code", "day", "holiday", "clean", "q", "qf")
              .checkpoint())
    hf_row = scored.agg(F.try_divide(F.avg(F.when(F.col("holiday"), F.col("clean"))),
                                     F.avg(F.when(~F.col("holiday"), F.col("clean")))).alias("hf"))
    hf = F.coalesce(hf_row.scalar(), F.lit(1.0))
    hf = F.when(hf > 0, hf).otherwise(F.lit(1.0))
    factor = F.col("qf") * F.when(F.col("holiday"), hf).otherwise(F.lit(1.0))
    quarter = scored.groupBy("product_code", "q").agg(F.first("qf").alias("qf"))
    adjusted = (scored.select("product_code", "day", (F.col("clean") / factor).alias("adjusted"))
                .repartition(parts, "product_code"))
    raw = adjusted.groupBy("product_code").applyInPandas(_fit_group(horizon, models), FORECAST_SCHEMA)
    future = (raw.withColumn("q", F.quarter("day")).join(quarter, ["product_code", "q"], "left")
              .join(F.broadcast(hol), "day", "left")
              .withColumn("holiday", F.coalesce(F.col("_hol"), F.lit(False)))
              .withColumn("qf", F.coalesce(F.col("qf"), F.lit(1.0))))
    return future.select("product_code", "day", *[(F.col(c) * factor).alias(c) for c in ("forecast", "low", "high")], "model")
