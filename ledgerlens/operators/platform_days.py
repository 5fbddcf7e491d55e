"""Payouts summed by platform and day, the table behind the series, curves and lifecycle, and by country or industry and day.

The first is built in one pass over the payouts and has one row per platform, day and
pair of industry and country, so everything derived from it costs days, not
payouts. Its rows can stand in for enriched payouts wherever amounts,
transactions or recipients are summed by platform or by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, LifecycleRules
from ledgerlens.functions.dates import MICROS_PER_DAY, date_lit, utc_day
from ledgerlens.functions.sizing import broadcast_if_small
from ledgerlens.operators.enrich import merchant_attributes


def _midnight(day: str) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)


def _several(attributes: DataFrame) -> DataFrame:
    """``(merchant, times)``: the merchants with several rows. These are few, so payouts are joined with them in place."""
    rows = attributes.groupBy(F.col("merchant_id").alias("merchant")).agg(F.count(F.lit(1)).alias("times"))
    return broadcast_if_small(rows.where("times > 1"))


def platform_days(payouts: DataFrame, industries: DataFrame, countries: DataFrame, rules: LifecycleRules = DEFAULT_RULES) -> DataFrame:
    """``date`` (00:00 UTC), ``platform_id``, ``platform_industry``, ``platform_country``, ``new_platform``, ``amount``, ``count``, ``recipients``.

    Sums equal those over the enriched payouts: a merchant with several rows in
    the dimensions multiplies its payouts there, and so do the factors here.
    ``recipients`` is the exact number of different recipients of that day. All
    days are kept; payouts without a date or platform are summed under NULL.
    """
    attributes = merchant_attributes(industries, countries)
    times = F.coalesce("times", F.lit(1))
    days = (
        payouts.select("platform_id", "recipient_id", utc_day("date").alias("day"), "amount", F.col("count"))
        .join(_several(attributes), F.col("recipient_id") == F.col("merchant"), "left")
        .groupBy("platform_id", "day")
        .agg(
            F.sum(F.col("amount") * times).alias("amount"),
            F.sum(F.col("count") * times).alias("count"),
            F.count_distinct("recipient_id").alias("recipients"),
        )
    )
    early = F.when(F.col("day") < date_lit(rules.new_platform_cutoff), 1).otherwise(0)
    days = days.withColumn("new_platform", (1 - F.max(early).over(Window.partitionBy("platform_id"))).cast("int"))
    labels = attributes.groupBy("merchant_id", "industry", "country").agg(F.count(F.lit(1)).alias("rows"))
    rows = F.coalesce("rows", F.lit(1))
    return days.join(labels, F.col("platform_id") == F.col("merchant_id"), "left").select(
        _midnight("day").alias("date"),
        "platform_id",
        F.col("industry").alias("platform_industry"),
        F.col("country").alias("platform_country"),
        "new_platform",
        (F.col("amount") * rows).alias("amount"),
        (F.col("count") * rows).alias("count"),
        "recipients",
    )


def enriched_platform_days(enriched: DataFrame) -> DataFrame:
    """The table of ``platform_days`` from enriched payouts that are stored already.

    Their labels and factors are there, so no merchant is joined again, and a
    platform's payouts of one day are shuffled once to sum them and count recipients.
    """
    labels = ["platform_id", "platform_industry", "platform_country", "new_platform"]
    return (
        enriched.select(*labels, utc_day("date").alias("day"), "recipient_id", "amount", "count")
        .repartition("platform_id", "day")
        .groupBy("day", *labels)
        .agg(F.sum("amount").alias("amount"), F.sum(F.col("count")).alias("count"), F.count_distinct("recipient_id").alias("recipients"))
        .select(_midnight("day").alias("date"), *labels, "amount", "count", "recipients")
    )


def country_days(payouts: DataFrame, industries: DataFrame, countries: DataFrame) -> DataFrame:
    """``date`` (00:00 UTC), ``recipient_country``, ``amount``, which equals the sum over the enriched payouts.

    Where the countries are too large to broadcast, only the columns needed are shuffled, once.
    """
    attributes = merchant_attributes(industries, countries)
    labels = attributes.groupBy("merchant_id", "country").agg(F.count(F.lit(1)).alias("rows"))
    return (
        payouts.select("platform_id", "recipient_id", utc_day("date").alias("day"), "amount")
        .join(_several(attributes), F.col("platform_id") == F.col("merchant"), "left")
        .select("recipient_id", "day", (F.col("amount") * F.coalesce("times", F.lit(1))).alias("amount"))
        .join(broadcast_if_small(labels), F.col("recipient_id") == F.col("merchant_id"), "left")
        .groupBy(_midnight("day").alias("date"), F.col("country").alias("recipient_country"))
        .agg(F.sum(F.col("amount") * F.coalesce("rows", F.lit(1))).alias("amount"))
    )


def industry_days(payouts: DataFrame, industries: DataFrame, countries: DataFrame) -> DataFrame:
    """``date`` (00:00 UTC), ``platform_industry``, ``amount``, which equals the sum over the enriched payouts."""
    return platform_days(payouts, industries, countries).groupBy("date", "platform_industry").agg(F.sum("amount").alias("amount"))
