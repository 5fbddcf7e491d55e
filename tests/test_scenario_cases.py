"""Scenario projection: a hand-worked five-day case and seeded draw plans."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import scenario as SC

LIBRARY = "preset string, platform_number long, day_of_year long, daily_amount long"
DRAWS = "preset string, trial long, slot int, start_day int, active boolean, platform_number long, delay int, multiplier double"


@pytest.fixture()
def hand_case(spark):
    curves = [("p", 1, d + 1, a) for d, a in enumerate([10, 20, 30, 40, 50])]
    curves += [("p", 2, d + 1, a) for d, a in enumerate([100, 0, 100, 0, 100])]
    draws = [
        ("p", 1, 1, 1, True, 1, 0, 1.0),
        ("p", 1, 2, 2, True, 2, 0, 0.8),
        ("p", 2, 1, 1, False, None, None, None),
        ("p", 2, 2, 2, True, 1, 45, 1.0),
        ("p", 3, 1, 1, True, 1, 0, 1.1),
        ("p", 3, 2, 2, False, None, None, None),
    ]
    baseline = spark.createDataFrame([("p", d, 1.0) for d in range(1, 6)], "preset string, day_of_year long, daily_amount double")
    return spark.createDataFrame(draws, DRAWS), spark.createDataFrame(curves, LIBRARY), baseline


def test_daily_totals_and_medians(hand_case):
    draws, library, baseline = hand_case
    totals = SC.daily_totals(draws, library, baseline, horizon=5)
    by_trial = {}
    for r in totals.collect():
        by_trial.setdefault(r.trial, {})[r.day_of_year] = r.daily_amount
    assert [by_trial[1][d] for d in range(1, 6)] == pytest.approx([1, 11, 101, 31, 121])
    assert [by_trial[2][d] for d in range(1, 6)] == pytest.approx([1, 1, 1, 1, 1])
    assert [by_trial[3][d] for d in range(1, 6)] == pytest.approx([1, 12, 23, 34, 45])
    medians = {r.trial: r.median_daily_amount for r in SC.trial_medians(totals).collect()}
    assert medians == pytest.approx({1: 31.0, 2: 1.0, 3: 23.0})
    q = SC.quartiles(SC.trial_medians(totals)).collect()[0]
    assert (q.trials, q.p25, q.median, q.p75) == (3, pytest.approx(12.0), pytest.approx(23.0), pytest.approx(27.0))


def test_without_baseline_empty_trial_keeps_zero_median(hand_case):
    draws, library, _ = hand_case
    medians = {r.trial: r.median_daily_amount for r in SC.trial_medians(SC.daily_totals(draws, library, None, horizon=5)).collect()}
    assert medians == pytest.approx({1: 30.0, 2: 0.0, 3: 22.0})
    q = SC.quartiles(SC.trial_medians(SC.daily_totals(draws, library, None, horizon=5))).collect()[0]
    assert (q.p25, q.median, q.p75) == (pytest.approx(11.0), pytest.approx(22.0), pytest.approx(26.0))


def test_box_stats_and_breakdown(hand_case):
    draws, library, baseline = hand_case
    box = SC.box_stats(SC.trial_medians(SC.daily_totals(draws, library, baseline, horizon=5))).collect()[0]
    assert box.iqr == pytest.approx(15.0)
    assert (box.whisker_low, box.whisker_high, box.outliers) == (pytest.approx(1.0), pytest.approx(31.0), 0)
    assert box.notch_low == pytest.approx(23 - 1.57 * 15 / 3**0.5)
    rows = SC.trial_breakdown(draws, library, horizon=5).orderBy("id", "day_of_year").collect()
    assert [(r.id, r.day_of_year, r.daily_amount) for r in rows] == [
        (1, d, pytest.approx(v)) for d, v in zip(range(1, 6), [0, 11, 22, 33, 44])
    ] + [(2, d, 0.0) for d in range(1, 6)]


def test_draw_plan_distribution_and_determinism(spark):
    library = spark.createDataFrame(
        [("hospitality", k, d, 1) for k in range(1, 17) for d in range(1, 3)], LIBRARY
    )
    plan = SC.draw_plan(spark, library, SC.HOSPITALITY, seed=7)
    stats = plan.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("active").cast("double")).alias("active"),
        F.avg((F.col("delay") == 0).cast("double")).alias("no_delay"),
        F.avg("multiplier").alias("mult"),
        F.avg("platform_number").alias("curve"),
        F.min("platform_number").alias("lo"),
        F.max("platform_number").alias("hi"),
    ).collect()[0]
    assert stats.n == 999 * 5
    assert abs(stats.active - 0.8) < 0.03
    assert abs(stats.no_delay - 0.7) < 0.03
    assert abs(stats.mult - 1.0) < 0.01
    assert abs(stats.curve - 8.5) < 0.05 * 8.5 and (stats.lo, stats.hi) == (1, 16)
    again = SC.draw_plan(spark, library.repartition(5), SC.HOSPITALITY, seed=7)
    assert sorted(map(tuple, plan.collect())) == sorted(map(tuple, again.collect()))
    other = SC.draw_plan(spark, library, SC.HOSPITALITY, seed=8)
    assert sorted(map(tuple, plan.collect())) != sorted(map(tuple, other.collect()))
