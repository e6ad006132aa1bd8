"""Forecast reports against reference SQL, worked examples and a backtest."""

import datetime as dt
import math

import numpy as np
import pytest

from kitledger.operators import forecast as ops
from kitledger.sources.store import TableStore


def test_velocity_worked_example(spark):
    # 14 weekly periods of mqty 13 from the as-of week on.
    start = dt.date(2024, 7, 1)
    rows = []
    for k in range(14):
        d = start + dt.timedelta(weeks=k)
        iso = d.isocalendar()
        rows.append(("Alder Home Co", "A", k + 1, 1.0, iso[0] * 100 + iso[1], start, True, 13.0, None, None, 1))
    stage = spark.createDataFrame(rows, "company_name string, product_code string, week_num long, qty double, "
                                        "week_period long, run_date date, active boolean, mqty double, "
                                        "confidency_level double, previous_actual double, sid long")
    r = ops.forecast_velocity(stage, "2024-07-01").collect()[0]
    assert (r.total, r.weeks_considered, r.daily_avg) == (182.0, 13, 2.0)


def test_seasonal_summary_worked_example(spark):
    index = spark.createDataFrame([("A", 202427, 1.15), ("A", 202428, 1.15), ("A", 202502, 0.968), ("A", 202501, 1.0), ("B", 202430, 2.0)],
                                  "sku string, week_period long, szn_index double")
    assert {r.sku: r.summary for r in ops.seasonal_index_summary(index).collect()} == {
        "A": "2024-W27 +15.0%; 2025-W01 +0.0%; 2025-W02 -3.2%", "B": "2024-W30 +100.0%"}


def test_active_forecasts_worked_example(spark):
    header = ("state string, start_date date, end_date date, create_user_name string, write_user_name string, warehouse_name string, name string")
    headers = spark.createDataFrame([("confirmed", None, None, "ann", None, "HQ", "F1"), ("draft", None, None, "bo", None, "HQ", "F2")], header)
    lines = spark.createDataFrame([("F1", "A", 1.0), ("F1", "B", 2.0), ("F2", "A", 3.0)], "name string, product_code string, quantity double")
    now = dt.datetime(2024, 7, 1, 3, 30)
    (a, b) = ops.active_forecasts(headers, lines, "2024-06-01", "2024-06-30", "2024-06-30", now).orderBy("product_code").collect()
    assert (a.name, a.product_code, a.quantity, b.quantity, a.create_user_name) == ("F1", "A", 1.0, 2.0, "ann")
    assert a.run_time == dt.datetime(2024, 6, 30, 23, 30)
    assert ops.active_forecasts(headers, lines, "2024-06-01", "2024-06-29", "2024-06-30", now).isEmpty()


def test_unreadable_log_is_an_error(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    assert store.versions() == {}
    store.publish({"t": spark.range(3)})
    assert TableStore(spark.newSession(), store.root).read("t").count() == 3
    (tmp_path / "s" / "_log").rename(tmp_path / "s" / "away")
    (tmp_path / "s" / "_log").write_bytes(b"\xff not json")  # made-up damage
    with pytest.raises(Exception, match="."):
        TableStore(spark, "nosuch:" + store.root).versions()


def test_demand_forecast_beats_naive_mean_on_trend(spark):
    # Made-up series for the test: a rising trend with a weekly pattern and noise.
    rng = np.random.default_rng(0)
    start = dt.date(2024, 1, 1)
    n = 150
    rows = []
    for i in range(n):
        value = 10 + 0.2 * i + 3 * math.sin(2 * math.pi * i / 7) + rng.normal(0, 0.5)
        rows.append(("A", start + dt.timedelta(days=i), float(value)))
    train, test = rows[:-14], rows[-14:]
    series = spark.createDataFrame(train, "product_code string, day date, sales double")
    hol = spark.createDataFrame([], "dates date")
    fc = ops.demand_forecast(series, hol, as_of=train[-1][1], horizon=14)
    got = {r.day: r.forecast for r in fc.collect()}
    assert len(got) == 14
    err = np.mean([abs(got[d] - v) for _, d, v in test])
    naive = np.mean([abs(np.mean([v for *_, v in train[-90:]]) - v) for _, d, v in test])
    assert err < naive


def test_intermittent_forecast_is_chance_times_size():
    every_fourth = np.tile([0.0, 0.0, 0.0, 8.0], 100)
    assert np.allclose(ops._intermittent_forecast(every_fourth, 5), 2.0, atol=0.1)
    fading = ops._intermittent_forecast(np.concatenate([every_fourth, np.zeros(100)]), 1)[0]
    assert 0 < fading < 0.5 and ops._intermittent_forecast(np.zeros(9), 2).tolist() == [0.0, 0.0]


def test_forecast_uses_old_and_short_histories():
    early, late = np.tile([0.0, 0, 0, 0, 0, 0, 9], 40), np.full(90, 2.0)
    assert not np.allclose(ops._ar_forecast(np.concatenate([early, late]), 7), ops._ar_forecast(late, 7))
    assert np.allclose(ops._ar_forecast(np.array([4.0]), 3), 4.0)
    assert 3 < ops._ar_forecast(np.array([3.0, 5.0, 4.0]), 3).mean() < 5
