"""Batch jobs of the enrichment, series, lifecycle and monthly reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_PERIOD, DEFAULT_RULES
from ledgerlens.operators import enrich as E
from ledgerlens.operators import lifecycle as L
from ledgerlens.operators import reports as R
from ledgerlens.operators import series as S
from ledgerlens.operators.platform_days import enriched_platform_days
from ledgerlens.plans.common import enriched, inputs, store, stored_country_days, stored_days


def payout_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile of the raw payouts table."""
    return E.payout_profile(inputs(spark, base).payouts)


def payouts_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Enrich every payout row and store the enriched table."""
    return store(spark, base).replace(enriched(spark, base), "payouts_enriched")


def country_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled daily net amount per recipient country; stored."""
    return store(spark, base).replace(S.country_daily_series(stored_country_days(spark, base)), "country_daily_series")


def country_daily_series_null_safe(spark: SparkSession, base: str) -> DataFrame:
    """Country series in which rows without a country keep their money."""
    return S.country_daily_series(stored_country_days(spark, base), null_safe=True)


def industry_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled daily net amount per platform industry; stored."""
    return store(spark, base).replace(S.industry_daily_series(stored_days(spark, base)), "industry_daily_series")


def country_industry_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled daily net amount per (recipient country, platform industry)."""
    return S.country_industry_daily_series(enriched(spark, base))


def education_curves(spark: SparkSession, base: str) -> DataFrame:
    """Numbered daily curves of established Education platforms; stored."""
    return store(spark, base).replace(S.education_curves(stored_days(spark, base)), "education_curves")


def food_beverage_curves(spark: SparkSession, base: str) -> DataFrame:
    """Numbered daily curves of established Food & Beverage platforms; stored."""
    return store(spark, base).replace(S.food_beverage_curves(stored_days(spark, base)), "food_beverage_curves")


def hospitality_curves(spark: SparkSession, base: str) -> DataFrame:
    """Numbered daily curves of established hospitality platforms; stored."""
    return store(spark, base).replace(S.hospitality_curves(stored_days(spark, base)), "hospitality_curves")


def platform_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """First and last payout day and new-platform flags per platform."""
    return L.platform_first_seen(inputs(spark, base).payouts)


def platform_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled daily activity of each platform from its first day."""
    return L.platform_daily_activity(stored_days(spark, base))


def platform_rolling_activity(spark: SparkSession, base: str) -> DataFrame:
    """Rolling and to-date recipients and rolling amount per platform day."""
    return L.platform_rolling_activity(stored_days(spark, base))


def platform_cumulative_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily activity with running totals and activation flags."""
    return L.platform_cumulative_metrics(stored_days(spark, base))


def _daily_metrics(spark: SparkSession, base: str, rules=DEFAULT_RULES, name: str = "platform_daily_metrics") -> DataFrame:
    """Compute the daily lifecycle table once, store it as ``name`` and read
    it back.

    The reports take several branches of this table (month-end snapshot,
    activation cohorts, volume); reading the stored table keeps each branch
    from recomputing the lifecycle from the payouts, and a lost executor
    only costs the rereading of stored files, not the long lineage.
    """
    metrics = L.platform_daily_metrics(stored_days(spark, base), DEFAULT_PERIOD, rules)
    return store(spark, base).replace(metrics, name)


def platform_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The full daily lifecycle table; stored for the monthly reports."""
    return _daily_metrics(spark, base)


def platform_adoption_category(spark: SparkSession, base: str) -> DataFrame:
    """Adoption category of every platform day."""
    return L.adoption_category(_daily_metrics(spark, base))


def adoption_counts(spark: SparkSession, base: str) -> DataFrame:
    """Platforms per adoption category at each month end."""
    return L.adoption_counts(L.adoption_category(_daily_metrics(spark, base)))


def adoption_counts_dormant_as_zero(spark: SparkSession, base: str) -> DataFrame:
    """Adoption counts reading a silent rolling window as amount 0."""
    rules = replace(DEFAULT_RULES, dormant_as_zero=True)
    metrics = _daily_metrics(spark, base, rules, name="platform_daily_metrics_dormant_as_zero")
    return L.adoption_counts(L.adoption_category(metrics))


def platform_rolling_exact_recipients(spark: SparkSession, base: str) -> DataFrame:
    """Exact rolling and to-date distinct recipients per platform day."""
    return L.platform_rolling_exact_recipients(inputs(spark, base).payouts)


def platform_activation_dates(spark: SparkSession, base: str) -> DataFrame:
    """One activation record per platform."""
    return L.platform_activation_dates(_daily_metrics(spark, base))


def cohort_activation_time(spark: SparkSession, base: str) -> DataFrame:
    """Slow activations and mean days to activation per start month."""
    return R.cohort_activation_time(_daily_metrics(spark, base))


def cohort_delayed_activation(spark: SparkSession, base: str) -> DataFrame:
    """Mean positive days to activation per start month."""
    return R.cohort_delayed_activation(_daily_metrics(spark, base))


def month_end_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Platforms, rolling recipients and new platforms per month end."""
    return R.month_end_snapshot(_daily_metrics(spark, base))


def monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Net volume in dollars per month."""
    return R.monthly_volume(_daily_metrics(spark, base))


def monthly_growth_report(spark: SparkSession, base: str) -> DataFrame:
    """The monthly growth report of the period, sorted by date."""
    return R.monthly_growth_report(_daily_metrics(spark, base))


def top_platform_by_volume(spark: SparkSession, base: str) -> DataFrame:
    """The highest-volume platform and its share of all money."""
    return R.top_platform_by_volume(inputs(spark, base).payouts)


def monthly_growth_report_without_top_platform(spark: SparkSession, base: str) -> DataFrame:
    """The monthly growth report with the highest-volume platform removed.

    Every daily measure belongs to one platform, so its rows are left out of the stored table.
    """
    top = R.top_platform_by_volume(inputs(spark, base).payouts)
    return R.monthly_growth_report(R.without_platforms(_daily_metrics(spark, base), top))


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every derived payout table in order and return the report.

    Each table is written as a new snapshot, so a rerun after a failure
    leaves no partial table visible; later steps read the stored enriched
    and daily tables, which also cuts the lineage of the long plan.
    """
    tables = store(spark, base)
    # A platform's payouts are stored together: their ids and labels take less space, also when they are shuffled later.
    facts = tables.replace(enriched(spark, base).sortWithinPartitions("platform_id", "date"), "payouts_enriched")
    tables.write(S.country_daily_series(facts), "country_daily_series")
    days = tables.replace(enriched_platform_days(facts), "platform_days")
    tables.write(S.industry_daily_series(days), "industry_daily_series")
    tables.write(S.education_curves(days), "education_curves")
    tables.write(S.food_beverage_curves(days), "food_beverage_curves")
    tables.write(S.hospitality_curves(days), "hospitality_curves")
    metrics = tables.replace(L.platform_daily_metrics(days), "platform_daily_metrics")
    return R.monthly_growth_report(metrics)


def platform_reactivation_events(spark: SparkSession, base: str) -> DataFrame:
    """Per month end: platforms returning from Abandoned or Un-Established
    to Activated or Established, read from the stored lifecycle table."""
    return L.reactivations_by_month(L.reactivation_events(L.adoption_category(_daily_metrics(spark, base))))
