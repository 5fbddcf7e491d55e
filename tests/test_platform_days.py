"""The daily platform table gives the same results as the enriched payouts it stands in for."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators import lifecycle as L
from ledgerlens.operators import series as S
from ledgerlens.operators.enrich import enrich_payouts
from ledgerlens.operators.platform_days import country_days, enriched_platform_days, industry_days, platform_days
from ledgerlens.plans import batch, forecast
from ledgerlens.sources.tables import InputTables

DERIVED = {
    "industry series": S.industry_daily_series,
    "education curves": S.education_curves,
    "hospitality curves": S.hospitality_curves,
    "rolling activity": L.platform_rolling_activity,
    "daily metrics": L.platform_daily_metrics,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    """Inputs with repeated and conflicting merchant rows."""
    return InputTables(spark, f"{os.environ['TEST_DATA_DIR']}/{request.param}")


def test_results_equal_those_of_the_payouts(tables):
    dimensions = tables.industries.unionByName(tables.industries.limit(40)), tables.countries
    enriched = enrich_payouts(tables.payouts, *dimensions)
    days = platform_days(tables.payouts, *dimensions)
    for name, derive in DERIVED.items():
        found, expected = derive(days), derive(enriched)
        assert found.schema.simpleString() == expected.schema.simpleString(), name
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), name


def test_days_of_enriched_payouts_equal_those_of_the_payouts(tables):
    dimensions = tables.industries.unionByName(tables.industries.limit(40)), tables.countries.unionByName(tables.countries.limit(40))
    expected = platform_days(tables.payouts, *dimensions)
    enriched = enrich_payouts(tables.payouts, *dimensions).localCheckpoint()
    found = enriched_platform_days(enriched)
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("null_safe", [False, True])
def test_country_series_equals_that_of_the_payouts(tables, null_safe):
    dimensions = tables.industries.unionByName(tables.industries.limit(40)), tables.countries.unionByName(tables.countries.limit(40))
    expected = S.country_daily_series(enrich_payouts(tables.payouts, *dimensions), null_safe=null_safe)
    found = S.country_daily_series(country_days(tables.payouts, *dimensions), null_safe=null_safe)
    assert found.schema.simpleString() == expected.schema.simpleString()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


@pytest.mark.parametrize("query", [forecast.forecast_input_cleaned, batch.country_daily_series_null_safe])
def test_series_are_read_from_stored_sums(spark, tables, query):
    plan = query(spark, tables.base)._jdf.queryExecution().optimizedPlan().toString()
    assert "payout_id" not in plan and "recipient_id" not in plan


def test_payouts_are_not_shuffled_to_find_repeated_merchants(tables):
    for summed in (platform_days, country_days):
        plan = summed(tables.payouts, tables.industries, tables.countries)._jdf.queryExecution().optimizedPlan().toString()
        assert "strategy=broadcast" in plan


def test_industry_series_equals_that_of_the_payouts(tables):
    dimensions = tables.industries.unionByName(tables.industries.limit(40)), tables.countries.unionByName(tables.countries.limit(40))
    expected = S.industry_daily_series(enrich_payouts(tables.payouts, *dimensions))
    found = S.industry_daily_series(industry_days(tables.payouts, *dimensions))
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_payouts_are_scanned_once(tables):
    plan = platform_days(tables.payouts, tables.industries, tables.countries)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("payout_id" in line for line in plan.splitlines() if "Relation" in line) == 1
