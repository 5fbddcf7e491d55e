"""Whole projections from stored tables, and the named tables behind them."""

import pytest

from ledgerlens.operators import scenario as SC
from ledgerlens.plans import forecast, scenario
from ledgerlens.plans.common import store
from ledgerlens.sources.tables import TableStore


def test_projections_add_their_baseline_to_the_entrants(spark, sf0001):
    whole = {r.preset: r for r in forecast.projection_refresh(spark, sf0001).collect()}
    entrants = {r.preset: r for r in scenario.scenario_box_stats(spark, sf0001).collect()}
    forecasts = spark.table(store(spark, sf0001).sql_name("industry_forecast_365d"))
    largest = {r.platform_industry: r.top for r in forecasts.groupBy("platform_industry").agg({"daily_amount": "max"}).toDF("platform_industry", "top").collect()}
    assert set(whole) == set(entrants) == set(SC.PRESETS)
    for name, preset in SC.PRESETS.items():
        top = largest.get(preset.baseline_industry, 0.0) if preset.baseline_industry else 0.0
        for column in ("q1", "median", "q3"):
            assert entrants[name][column] - 1e-6 <= whole[name][column] <= entrants[name][column] + top + 1e-6
    assert spark.table(store(spark, sf0001).sql_name("projection_trial_medians")).count() == sum(r.trials for r in whole.values())


def test_own_assumptions_of_the_sensitivity_report_equal_the_projection(spark, sf0001):
    found = {(r.preset, r.active_percent, r.delay_days): r for r in forecast.scenario_sensitivity(spark, sf0001).collect()}
    assert len(found) == 27 and {r.trials for r in found.values()} == {999}
    jobs = {"education": (60, forecast.scenario_education), "food_beverage": (93, forecast.scenario_food_beverage), "hospitality": (80, scenario.scenario_hospitality)}
    for preset, (chance, job) in jobs.items():
        own, whole = found[preset, chance, 45], job(spark, sf0001).first()
        assert own.median_change == 0
        assert (own.p25, own.median, own.p75) == pytest.approx((whole.p25, whole.median, whole.p75))


def test_a_failed_write_leaves_the_named_table_as_it_was(spark, scratch_dir):
    tables = TableStore(spark, f"{scratch_dir}/named", "named_tables")
    tables.write(spark.range(3), "numbers")
    with pytest.raises(Exception):
        tables.write(spark.range(5).selectExpr("raise_error('made-up failure') AS id"), "numbers")
    assert spark.table(tables.sql_name("numbers")).count() == tables.read("numbers").count() == 3
    tables.write(spark.range(4).selectExpr("id", "id + 1 AS next"), "numbers")
    assert spark.sql("SELECT max(next) FROM named_tables.numbers").first()[0] == 4
    assert len(tables.superseded("numbers")) == 1 and tables.latest("numbers") not in tables.superseded("numbers")
