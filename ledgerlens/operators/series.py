"""Zero-filled daily series per key, and numbered platform curves.

A series has one row per key and period day.  The keys and the period sums
come from a single aggregation of the fact rows; the key-by-day grid is
generated per key with ``explode(sequence(...))`` (no join with a calendar
table), and the sums are folded onto it with a union and one more
aggregation, which also works for NULL keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_PERIOD, Period
from ledgerlens.functions.dates import date_lit, day_sequence, in_period, instant_in_period, utc_day
from ledgerlens.functions.numbering import number_keys

# Platform industries of the three curve cohorts, as stored in the industry table.
EDUCATION_INDUSTRIES = ("Education",)
FOOD_BEVERAGE_INDUSTRIES = ("Food & Beverage",)
HOSPITALITY_INDUSTRIES = ("Food & Beverage", "Travel & Hospitality")


def daily_series(
    enriched: DataFrame,
    keys: Sequence[str],
    period: Period = DEFAULT_PERIOD,
    null_safe: bool = False,
    keys_from_period: bool = False,
) -> DataFrame:
    """``(date, *keys, daily_amount)`` for every key and every period day.

    Keys are the distinct key values of all rows (or only of in-period rows
    when ``keys_from_period``), NULL included.  With ``null_safe`` false a
    NULL key gets its grid rows but none of the money, the behaviour of an
    equality join; with it true, rows whose key is NULL keep their money.
    Days outside the period are ignored.
    """
    keys = list(keys)
    day = utc_day("date")
    inside = in_period(day, period.start, period.end)
    facts = enriched.where(inside) if keys_from_period else enriched
    agg = facts.groupBy(*keys, F.when(inside, day).alias("date")).agg(
        F.sum("amount").alias("daily_amount")
    )
    grid = (
        agg.select(*keys)
        .distinct()
        .select(*keys, F.explode(day_sequence(period.start, period.end)).alias("date"), F.lit(0).cast("long").alias("daily_amount"))
    )
    sums = agg.where(F.col("date").isNotNull())
    if not null_safe:
        for k in keys:
            sums = sums.where(F.col(k).isNotNull())
    return (
        grid.unionByName(sums.select(*keys, "date", "daily_amount"))
        .groupBy("date", *keys)
        .agg(F.coalesce(F.sum("daily_amount"), F.lit(0)).cast("long").alias("daily_amount"))
    )


def country_daily_series(enriched: DataFrame, period: Period = DEFAULT_PERIOD, null_safe: bool = False) -> DataFrame:
    """Net amount per recipient country and day, 0 on empty days."""
    return daily_series(enriched, ["recipient_country"], period, null_safe=null_safe)


def industry_daily_series(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Net amount per platform industry and day, 0 on empty days."""
    return daily_series(enriched, ["platform_industry"], period)


def country_industry_daily_series(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Net amount per (recipient country, platform industry) pair and day.

    Pairs are those seen in the period; NULL is an ordinary value here.
    """
    return daily_series(
        enriched, ["recipient_country", "platform_industry"], period, null_safe=True, keys_from_period=True
    ).select("date", "recipient_country", "platform_industry", "daily_amount")


def platform_day_sums(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``(platform_id, date, daily_amount)`` over in-period rows of any industry."""
    day = utc_day("date")
    return (
        enriched.where(instant_in_period("date", period.start, period.end) & in_period(day, period.start, period.end))
        .groupBy("platform_id", day.alias("date"))
        .agg(F.sum("amount").alias("daily_amount"))
    )


def platform_curves(
    enriched: DataFrame,
    industries: Sequence[str],
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Full-period, zero-filled daily curve of each established platform of
    the given industries, for resampling.

    The cohort is every platform with an enriched row in one of
    ``industries`` and ``new_platform = 0``.  Platforms are numbered 1..K by
    ascending id and days 1..N by date.  A curve's amount counts all of the
    platform's rows, whatever their industry.
    """
    cohort = (
        enriched.where(F.col("platform_industry").isin(list(industries)) & (F.col("new_platform") == 0))
        .select("platform_id")
        .distinct()
    )
    numbered = number_keys(cohort, "platform_id", "platform_index")
    sums = platform_day_sums(enriched, period).join(cohort, "platform_id", "left_semi")
    grid = numbered.select(
        "platform_id", "platform_index", F.explode(day_sequence(period.start, period.end)).alias("date")
    )
    return grid.join(sums, ["platform_id", "date"], "left").select(
        "date",
        F.coalesce(F.col("daily_amount"), F.lit(0)).cast("long").alias("daily_amount"),
        "platform_index",
        (F.datediff("date", date_lit(period.start)) + 1).cast("long").alias("date_index"),
    )


def education_curves(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return platform_curves(enriched, EDUCATION_INDUSTRIES, period)


def food_beverage_curves(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return platform_curves(enriched, FOOD_BEVERAGE_INDUSTRIES, period)


def hospitality_curves(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return platform_curves(enriched, HOSPITALITY_INDUSTRIES, period)
