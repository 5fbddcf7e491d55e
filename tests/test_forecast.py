"""Forecast behaviour: degenerate series, weekly patterns, trends, recovery
of a known AR coefficient, interval coverage, holidays and model storage."""

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ledgerlens.functions import arima, spikes
from ledgerlens.operators import forecast as FC
from ledgerlens.plans import forecast as jobs
from ledgerlens.plans.common import store

START = dt.date(2018, 1, 1)


def weekdays(n, start=START):
    return np.array([(start + dt.timedelta(days=i)).weekday() for i in range(n)])


def run(y, horizon=14, level=0.8, holiday=None, future_holiday=None):
    n = len(y)
    model = arima.fit(np.asarray(y, float), weekdays(n), np.zeros(n) if holiday is None else holiday)
    fut = weekdays(n + horizon)[n:]
    return model, arima.forecast(model, fut, np.zeros(horizon) if future_holiday is None else future_holiday, level)


def test_all_zero_series():
    _, (p, lo, hi) = run(np.zeros(365))
    assert np.all(p == 0) and np.all(lo == 0) and np.all(hi == 0)


def test_constant_series():
    _, (p, lo, hi) = run(np.full(365, 1234.0))
    assert p == pytest.approx(np.full(14, 1234.0)) and lo == pytest.approx(p) and hi == pytest.approx(p)


def test_weekly_pattern_continues_in_phase():
    pattern = np.array([5, 9, 9, 9, 9, 20, 1], float)
    y = pattern[weekdays(365)]
    _, (p, _, _) = run(y, horizon=21)
    assert p == pytest.approx(pattern[weekdays(386)[365:]], rel=1e-6)


def test_steep_downward_trend_stays_non_negative():
    y = np.linspace(100000, 0, 365) + np.random.default_rng(1).normal(0, 50, 365)
    _, (p, lo, hi) = run(y, horizon=365, level=0.9)
    assert np.all(p >= 0) and np.all(lo >= 0) and np.all(hi >= p) and np.all(lo <= p)
    assert np.max(p) <= 10 * np.max(np.abs(y))


def test_ar1_coefficient_and_coverage():
    rng = np.random.default_rng(42)
    covered, total, coefs = 0, 0, []
    for _ in range(40):
        e = np.zeros(400)
        noise = rng.normal(0, 100, 400)
        for t in range(1, 400):
            e[t] = 0.6 * e[t - 1] + noise[t]
        y = 10000 + e
        model, (p, lo, hi) = run(y[:365], horizon=1, level=0.8)
        if len(model.ar) == 1 and not model.ma and model.d == 0:
            coefs.append(model.ar[0])
        covered += int(lo[0] <= y[365] <= hi[0])
        total += 1
    assert len(coefs) >= 10 and abs(np.median(coefs) - 0.6) < 0.1
    assert 0.6 <= covered / total <= 0.97


def test_holiday_dip_repeats():
    n = 365
    hol = np.zeros(n)
    hol[[0, 14, 49, 147, 184, 245, 314, 325, 358]] = 1
    y = 1000 + np.random.default_rng(3).normal(0, 10, n) - 800 * hol
    model, _ = run(y, holiday=hol)
    fut_h = np.zeros(14)
    fut_h[0] = 1
    _, (p, _, _) = run(y, holiday=hol, future_holiday=fut_h)
    assert model.holiday_effect < -400 and p[0] < p[1] - 300


def test_two_points_fall_back_to_mean():
    model = arima.fit(np.array([3.0, 5.0]), weekdays(2), np.zeros(2))
    p, lo, hi = arima.forecast(model, weekdays(367)[2:], np.zeros(365), 0.8)
    assert model.method == "mean" and len(p) == 365 and p == pytest.approx(np.full(365, 4.0))


def test_spark_fit_store_and_forecast(spark, scratch_dir):
    days = [START + dt.timedelta(days=i) for i in range(365)]
    rows = [(None, d, 0) for d in days]
    rows += [("flat", d, 500) for d in days]
    rows += [("weekly", d, 100 * (d.weekday() + 1)) for d in days]
    series = spark.createDataFrame(rows, "k string, date date, daily_amount long")
    holidays = spark.createDataFrame([(dt.date(2018, 12, 25),), (dt.date(2019, 1, 1),)], "day date")
    models = FC.fit_models(series, "k", holidays)
    path = f"{scratch_dir}/models"
    models.write.parquet(path)
    stored = spark.read.parquet(path)
    out = FC.forecast(stored, "k", holidays, 7, 0.8).collect()
    by = {}
    for r in out:
        by.setdefault(r.k, []).append(r)
    assert set(by) == {None, "flat", "weekly"} and all(len(v) == 7 for v in by.values())
    assert all(r.forecast == 0 and r.lower == 0 and r.upper == 0 for r in by[None])
    assert all(r.forecast == pytest.approx(500) for r in by["flat"])
    assert all(r.forecast == pytest.approx(100 * (r.date.weekday() + 1)) for r in by["weekly"])
    again = FC.forecast(models, "k", holidays, 7, 0.8).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, out), key=str)


def test_country_forecast_job_shape(spark, sf0001):
    out = jobs.country_forecast_7d(spark, sf0001)
    future = out.where(F.col("date") > F.lit("2018-12-31").cast("date"))
    keys = out.select("recipient_country").distinct().count()
    assert future.count() == 7 * keys
    bad = future.where(
        (F.col("ci_80_lower") < 0) | (F.col("daily_amount") < F.col("ci_80_lower")) | (F.col("daily_amount") > F.col("ci_80_upper"))
    )
    assert bad.count() == 0
    assert out.where(F.col("date") <= F.lit("2018-12-31").cast("date")).where(F.col("ci_80_lower").isNotNull()).count() == 0


def test_industry_backtest_scores_the_held_out_days(spark, sf001):
    from ledgerlens.operators import series as S
    from ledgerlens.plans import common
    scores = {r.platform_industry: r for r in jobs.forecast_backtest_by_industry(spark, sf001).collect()}
    held = (
        S.industry_daily_series(common.enriched(spark, sf001))
        .where(F.col("date") > F.lit("2018-12-03").cast("date"))
        .groupBy("platform_industry")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("daily_amount").alias("total"))
        .collect()
    )
    assert scores and set(scores) == {r.platform_industry for r in held}
    for r in held:
        got = scores[r.platform_industry]
        assert (got.points, got.actual_total) == (28, r.total) == (r.n, r.total)
        assert 0.0 <= got.coverage_90 <= 1.0 and got.mae >= 0.0


def test_one_huge_refund_does_not_lift_the_forecast():
    days = np.arange(365)
    for refund_day in (40, 185, 364):
        for holidays in (days % 50 == 0, days == refund_day):
            series = 60.0 + 40.0 * np.sin(days / 3.0)
            series[refund_day] = -1_000_000.0
            model = arima.fit(series, days % 7, holidays.astype(float))
            point, lower, upper = arima.forecast(model, days % 7, (days % 30 == 0).astype(float), 0.9)
            assert point.max() <= 10 * series.max() and (lower <= point).all() and (point <= upper).all()


SERIES = {
    "normal": lambda rng, n: 1000 + rng.normal(0, 50, n),
    "skewed": lambda rng, n: rng.lognormal(7, 0.8, n),
    "counts": lambda rng, n: rng.poisson(20, n) * 100.0,
}


@pytest.mark.parametrize("kind", SERIES)
@pytest.mark.parametrize("freak_days", [0, 2])
def test_intervals_hold_their_share_of_days(kind, freak_days):
    rng = np.random.default_rng(7)
    days, inside = weekdays(393), []
    for _ in range(40):
        y = SERIES[kind](rng, 393)
        past = y[:365].copy()
        past[rng.integers(365, size=freak_days)] = 40 * past.max()
        _, cleaned = spikes.clean(past, days[:365], np.zeros(365))
        model = arima.fit(cleaned, days[:365], np.zeros(365), past - cleaned)
        _, low, high = arima.forecast(model, days[365:], np.zeros(28), 0.8)
        inside.append(np.mean((y[365:] >= low) & (y[365:] <= high)))
    assert 0.75 <= np.mean(inside) <= 0.85


@pytest.mark.parametrize("pattern", [[0] * 7, [0, 0, 0, 0, 0, 0, 5], [700] * 7, [5, 9, 9, 9, 9, 20, 1], [0, 1, 2, 3, 4, 5, 1000]])
def test_a_freak_day_in_a_regular_series_is_the_only_spike(pattern):
    days = weekdays(365)
    holidays = (np.arange(365) % 40 == 3).astype(float)
    usual = np.array(pattern, float)[days]
    assert not spikes.clean(usual, days, holidays)[0].any()
    for day in (0, 1, 9, 100, 180, 200, 363, 364):
        for freak in (20 * max(pattern) + 1, -20 * max(pattern) - 1):
            y = usual.copy()
            y[day] = freak
            spike, cleaned = spikes.clean(y, days, holidays)
            assert np.flatnonzero(spike).tolist() == [day]
            assert cleaned == pytest.approx(usual)


def test_spikes_are_few_and_do_not_depend_on_the_unit():
    rng = np.random.default_rng(3)
    days, holidays = weekdays(365), (np.arange(365) % 40 == 3).astype(float)
    for share in (0.02, 0.08, 0.3, 1.0):
        y = np.round(rng.lognormal(8, 2, 365)) * (rng.random(365) < share)
        spike, cleaned = spikes.clean(y, days, holidays)
        assert spike.sum() < 36.5
        assert y[~spike].min() <= cleaned.min() and cleaned.max() <= y[~spike].max()
        for factor in (3, 7, 1000):
            assert (spikes.clean(factor * y, days, holidays)[0] == spike).all()


def test_sql_forecasts_are_those_of_the_job(spark):
    """Made-up series with a weekly pattern; one has no key."""
    rng = np.random.default_rng(3)
    rows = [
        (key, START + dt.timedelta(days=i), float(level * (1 + (i % 7 == 3)) + rng.normal(0, level / 10)))
        for key, level in (("a", 100), ("b", 5000), (None, 0.1))
        for i in range(200)
    ]
    series = spark.createDataFrame(rows, "country string, date date, daily_amount double")
    # The last day is the 19th of July; one holiday lies ahead and one behind.
    holidays = spark.createDataFrame([(dt.date(2018, 7, 22),), (dt.date(2018, 5, 28),)], "day date")
    models = FC.fit_models(series, "country", holidays)
    FC.register_forecast(holidays)
    found = spark.sql("SELECT * FROM forecast(TABLE(SELECT * FROM {models}) PARTITION BY (country), 10, 0.9)", models=models)
    expected = FC.forecast(models, "country", holidays, 10, 0.9)
    assert found.schema.simpleString() == expected.schema.simpleString()
    key = lambda r: (r["country"] or "", r["h"])
    pairs = list(zip(sorted(found.collect(), key=key), sorted(expected.collect(), key=key), strict=True))
    assert len(pairs) == 30
    for a, b in pairs:
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-9)


def test_stored_models_answer_sql_within_their_horizon(spark, sf0001):
    found = jobs.forecast_in_sql(spark, sf0001).toPandas()
    assert (found["confidence_interval_lower_bound"] >= 0).all()
    assert (found["confidence_interval_lower_bound"] <= found["forecast_value"]).all()
    assert (found["forecast_value"] <= found["confidence_interval_upper_bound"]).all()
    days = found.fillna({"series_key": "-"}).groupby(["model", "series_key"])["forecast_timestamp"].agg(["count", "min"]).reset_index()
    assert set(zip(days["model"], days["count"])) == {("country", 7), ("industry", 365)}
    assert set(days["min"].astype(str)) == {"2019-01-01"}

    def country(row):
        return row["recipient_country"] or "-", row["date"]

    expected = {country(r): r for r in jobs.country_forecast_7d(spark, sf0001).where("date >= '2019-01-01'").collect()}
    mine = found[found["model"] == "country"].fillna({"series_key": "-"})
    assert len(mine) == len(expected)
    for row in mine.itertuples():
        other = expected[row.series_key, row.forecast_timestamp.date()]
        assert row.forecast_value == pytest.approx(100 * other["daily_amount"])
        assert row.confidence_interval_upper_bound == pytest.approx(100 * other["ci_80_upper"])

    table = store(spark, sf0001).sql_name("country_forecast_models")
    with pytest.raises(PythonException, match="at most 7 days"):
        spark.sql(f"SELECT * FROM forecast(TABLE({table}) PARTITION BY (recipient_country), 8, 0.8)").collect()
