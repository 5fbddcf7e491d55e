"""Hand-worked lifecycle case: three platforms with known reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_PERIOD
from ledgerlens.operators import enrich as E
from ledgerlens.operators import lifecycle as L
from ledgerlens.operators import series as S
from ledgerlens.sources.schemas import COUNTRIES, INDUSTRIES, PAYOUTS


def ts(y, m, d):
    return dt.datetime(y, m, d, 12, 0, tzinfo=dt.timezone.utc)


def rows_a_b_c(extra=()):
    rows = []
    pid = 1
    for day in (10, 11, 12, 13):
        rows.append((pid, ts(2018, 2, day), "A", "r1", 1, 3000, ts(2018, 2, day)))
        pid += 1
    rows.append((pid, ts(2018, 2, 20), "A", "r1", 1, 100000, ts(2018, 2, 20)))
    pid += 1
    for r in range(1, 6):
        rows.append((pid, ts(2018, 1, 5), "B", f"r{r}", 1, 2000, ts(2018, 1, 5)))
        pid += 1
    rows.append((pid, ts(2018, 1, 20), "B", "r2", 1, -500, ts(2018, 1, 20)))
    pid += 1
    rows.append((pid, ts(2018, 3, 31), "C", "r9", 2, 700, ts(2018, 3, 31)))
    return rows + list(extra)


@pytest.fixture()
def case(spark):
    payouts = spark.createDataFrame(rows_a_b_c(), PAYOUTS)
    industries = spark.createDataFrame([("A", "Education"), ("C", "Education"), ("B", "Food & Beverage")], INDUSTRIES)
    countries = spark.createDataFrame([(m, "US") for m in ("A", "B", "C", "r1", "r2", "r3", "r4", "r5")], COUNTRIES)
    return payouts, industries, countries


def test_profile(case):
    payouts, _, _ = case
    row = E.payout_profile(payouts).collect()[0]
    assert tuple(row)[:8] == (12, 3, 6, 13, 122200, -500, 100000, 2)
    assert row.min_date.date() == dt.date(2018, 1, 5) and row.max_date.date() == dt.date(2018, 3, 31)


def metrics_of(case):
    payouts, industries, countries = case
    return L.platform_daily_metrics(E.enrich_payouts(payouts, industries, countries))


def test_lifecycle_traps(case):
    m = {(r.platform_id, r.date): r for r in metrics_of(case).collect()}
    # The rolling window is 29 days: still 100000 on 03-20, NULL on 03-21.
    assert m[("A", dt.date(2018, 3, 20))].total_amount_last_28d == 100000
    assert m[("A", dt.date(2018, 3, 21))].total_amount_last_28d is None
    # Summed daily distinct counts: A activates on 02-20 with one real recipient.
    assert m[("A", dt.date(2018, 2, 19))].is_activated == 0
    assert m[("A", dt.date(2018, 2, 20))].is_activated == 1
    # Two activation rows for A (0 and 10 days), one for C (0 days).
    marked = sorted((k[0], k[1], r.days_to_activation) for k, r in m.items() if r.is_activation_date == 1)
    assert marked == [
        ("A", dt.date(2018, 2, 10), 0),
        ("A", dt.date(2018, 2, 20), 10),
        ("B", dt.date(2018, 1, 5), None),
        ("C", dt.date(2018, 3, 31), 0),
    ]
    # Filled days have NULL attributes.
    assert m[("A", dt.date(2018, 2, 14))].platform_industry is None
    # Refunds can undo activation.
    assert m[("B", dt.date(2018, 1, 5))].is_activated == 1
    assert m[("B", dt.date(2018, 1, 20))].is_activated == 0


def test_categories(case):
    cats = {(r.platform_id, r.date): r.product_adoption_category for r in L.adoption_category(metrics_of(case)).collect()}
    assert cats[("A", dt.date(2018, 3, 20))] == "Established"
    assert cats[("A", dt.date(2018, 3, 21))] == "Activated"
    assert cats[("B", dt.date(2018, 1, 31))] == "Abandoned"
    assert cats[("B", dt.date(2018, 2, 28))] == "Unactivated"


def test_null_country_loses_money(case):
    payouts, industries, countries = case
    series = S.country_daily_series(E.enrich_payouts(payouts, industries, countries)).collect()
    assert len(series) == 2 * DEFAULT_PERIOD.days
    totals = {}
    for r in series:
        totals[r.recipient_country] = totals.get(r.recipient_country, 0) + r.daily_amount
    assert totals == {"US": 121500, None: 0}
    safe = S.country_daily_series(E.enrich_payouts(payouts, industries, countries), null_safe=True).collect()
    assert sum(r.daily_amount for r in safe if r.recipient_country is None) == 700


def test_education_curve_is_platform_a(case):
    payouts, industries, countries = case
    curves = S.education_curves(E.enrich_payouts(payouts, industries, countries)).collect()
    assert len(curves) == 365 and {r.platform_index for r in curves} == {1}
    assert sum(r.daily_amount for r in curves) == 112000


def test_late_platform_and_duplicate_dimension(spark, case):
    payouts, industries, countries = case
    late = (99, ts(2019, 1, 3), "D", "r1", 1, 5000, ts(2019, 1, 3))
    more = spark.createDataFrame(rows_a_b_c([late]), PAYOUTS)
    metrics = L.platform_daily_metrics(E.enrich_payouts(more, industries, countries))
    assert metrics.where(F.col("platform_id") == "D").count() == 0
    doubled = industries.unionByName(spark.createDataFrame([("B", "Retail")], INDUSTRIES))
    enriched = E.enrich_payouts(payouts, doubled, countries)
    assert enriched.where(F.col("platform_id") == "B").count() == 12
