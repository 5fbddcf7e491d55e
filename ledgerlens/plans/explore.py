"""Jobs of the exploratory summaries and the data-quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_PERIOD
from ledgerlens.operators import explore as X
from ledgerlens.operators import growth_bridge, reach, refunds
from ledgerlens.operators import quality as Q
from ledgerlens.operators.merchants import resolve_merchants
from ledgerlens.operators.restatement import monthly_volume_as_known as volume_as_known
from ledgerlens.operators.stop_risk import platform_stop_risk as stop_risk
from ledgerlens.plans.common import enriched, inputs, store


def approx_recipients_by_platform_month(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct recipients per platform and month."""
    return X.approx_recipients_by_platform_month(inputs(spark, base).payouts)


def approx_amount_quantiles_by_industry(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based amount quantiles per platform industry."""
    return X.approx_amount_quantiles_by_industry(enriched(spark, base))


def approx_daily_recipients_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct recipients per recipient country and day."""
    t = inputs(spark, base)
    return X.approx_daily_recipients_by_country(t.payouts, t.countries)


def top_recipients_by_amount(spark: SparkSession, base: str) -> DataFrame:
    """The 100 recipients receiving the most net money."""
    return X.top_recipients_by_amount(inputs(spark, base).payouts)


def dormant_platforms(spark: SparkSession, base: str) -> DataFrame:
    """Platforms silent over the last 29 days of the period."""
    return X.dormant_platforms(inputs(spark, base).payouts)


def cohort_retention_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Monthly retention of each start-month cohort."""
    return X.cohort_retention_matrix(inputs(spark, base).payouts)


def new_recipients_by_month(spark: SparkSession, base: str) -> DataFrame:
    """New recipients per month and the platforms that onboarded them."""
    return X.new_recipients_by_month(inputs(spark, base).payouts)


def country_flow_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly money between platform and recipient countries."""
    return X.country_flow_monthly(enriched(spark, base))


def platform_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per platform and month activity summary."""
    return X.platform_monthly_summary(inputs(spark, base).payouts)


def recipient_platform_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per recipient: paying platforms, rows, amount and first day."""
    return X.recipient_platform_counts(inputs(spark, base).payouts)


def monthly_volume_by_industry(spark: SparkSession, base: str) -> DataFrame:
    """Monthly volume, refunds and platforms per platform industry."""
    return X.monthly_volume_by_industry(enriched(spark, base))


def weekday_amount_profile(spark: SparkSession, base: str) -> DataFrame:
    """Weekday spread of money and refunds per platform industry."""
    return X.weekday_amount_profile(enriched(spark, base))


def new_vs_existing_volume(spark: SparkSession, base: str) -> DataFrame:
    """Monthly volume of new against established platforms."""
    return X.new_vs_existing_volume(enriched(spark, base))


def payouts_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Invalid raw payout rows with their first broken rule; stored."""
    return store(spark, base).replace(Q.quarantined(inputs(spark, base).payouts), "payouts_quarantine")


def payouts_ingest_batch(spark: SparkSession, base: str) -> DataFrame:
    """Validate raw payouts, quarantine invalid rows, keep each valid payout
    once and store the clean table, replaced whole on every run."""
    raw = inputs(spark, base).payouts
    tables = store(spark, base)
    tables.write(Q.quarantined(raw), "payouts_quarantine")
    return tables.replace(Q.valid_payouts(raw), "payouts_clean")


def payouts_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each payout_id once, whatever its validity."""
    return Q.dedup_payouts(inputs(spark, base).payouts)


def late_payout_report(spark: SparkSession, base: str) -> DataFrame:
    """Arrival lateness per month of payout date."""
    return Q.late_payout_report(inputs(spark, base).payouts)


def merchant_dimension_check(spark: SparkSession, base: str) -> DataFrame:
    """Merchant ids repeated in the industry or country dimension."""
    t = inputs(spark, base)
    return Q.merchant_dimension_check(t.industries, t.countries)


def unmatched_dimension_report(spark: SparkSession, base: str) -> DataFrame:
    """Payouts whose platform or recipient lacks a dimension row."""
    t = inputs(spark, base)
    return Q.unmatched_dimension_report(t.payouts, t.industries, t.countries)


def recipient_concentration_by_platform(spark: SparkSession, base: str) -> DataFrame:
    """Per platform and month: largest recipient's share and Herfindahl index."""
    return X.recipient_concentration_by_platform(inputs(spark, base).payouts)


def merchants_resolved(spark: SparkSession, base: str) -> DataFrame:
    """One row per merchant with a single industry and country; stored."""
    t = inputs(spark, base)
    return store(spark, base).replace(resolve_merchants(t.industries, t.countries), "merchants_resolved")


def monthly_volume_as_known(spark: SparkSession, base: str) -> DataFrame:
    """Each month's volume as it was known at every later month end."""
    return volume_as_known(inputs(spark, base).payouts)


def platform_stop_risk(spark: SparkSession, base: str) -> DataFrame:
    """How likely active platforms are to stop next month, from mid-year on."""
    year = DEFAULT_PERIOD.end.year
    return stop_risk(inputs(spark, base).payouts, dt.date(year, 6, 30), DEFAULT_PERIOD.end)


def recipient_reach(spark: SparkSession, base: str) -> DataFrame:
    """Different recipients of the 7, 28, 90 and 365 days up to each month end,
    overall, per country and per industry, from stored daily summaries."""
    t = inputs(spark, base)
    summaries = store(spark, base).replace(reach.recipient_days(t.payouts, t.industries, t.countries), "recipient_days")
    return reach.recipients_in_periods(summaries, reach.month_end_periods(summaries))


def volume_growth_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Each month's change in volume by new, returned, grown, shrunk and stopped platforms."""
    return growth_bridge.volume_growth_bridge(inputs(spark, base).payouts)


def refunds_matched(spark: SparkSession, base: str) -> DataFrame:
    """The earlier payouts that each refund takes back, and how soon."""
    lines = store(spark, base).replace(refunds.payout_lines(inputs(spark, base).payouts), "payout_lines")
    return refunds.match_refunds(lines)
