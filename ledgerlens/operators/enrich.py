"""Payout profile and enrichment with merchant attributes.

Platforms and recipients share one merchant id space, so the industry and
country dimensions are each joined twice, once per role.  The two dimensions
are first combined into one attribute table (every industry row paired with
every country row of the same merchant), which keeps the row multiplication
of duplicate dimension rows exactly as separate left joins would give it.
Both role tables are bounded by the number of merchants, not payouts; each
is measured and broadcast when it fits the session's broadcast threshold,
so the fact table is then streamed through without any shuffle.  A side too
large to broadcast is joined by shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, LifecycleRules
from ledgerlens.functions.dates import date_lit, utc_day
from ledgerlens.functions.sizing import broadcast_if_small


def payout_profile(payouts: DataFrame) -> DataFrame:
    """One-row profile: row and key counts, sums, amount and date ranges."""
    return payouts.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.countDistinct("platform_id").alias("platform_count"),
        F.countDistinct("recipient_id").alias("recipient_count"),
        F.sum(F.col("count")).alias("total_sum"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.countDistinct(F.col("count")).alias("distinct_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def merchant_attributes(industries: DataFrame, countries: DataFrame) -> DataFrame:
    """``(merchant_id, industry, country)``: every pairing of a merchant's rows.

    A merchant listed in only one dimension gets NULL for the other.
    """
    return industries.select("merchant_id", "industry").join(
        countries.select("merchant_id", "country"), "merchant_id", "full_outer"
    )


def platform_new_flags(payouts: DataFrame, cutoff) -> DataFrame:
    """``(platform_id, new_platform)``: 1 when no row of the platform has a day
    before ``cutoff``.  NULL platform_id rows form one group.

    A grouped aggregate with map-side partial results replaces a window over
    the fact table, so a platform holding a large share of all rows does not
    land in one task.
    """
    early = F.when(utc_day("date") < date_lit(cutoff), 1).otherwise(0)
    return payouts.groupBy("platform_id").agg((1 - F.max(early)).cast("int").alias("new_platform"))


def enrich_payouts(
    payouts: DataFrame,
    industries: DataFrame,
    countries: DataFrame,
    rules: LifecycleRules = DEFAULT_RULES,
    platform_flags: DataFrame | None = None,
) -> DataFrame:
    """Every payout row with industry and country of both parties, the refund
    flag, the weekday (Sunday = 1) and the new-platform flag.

    Duplicate merchant rows multiply payout rows, as plain left joins do.
    ``platform_flags`` (``platform_id, new_platform``) replaces the flags
    computed from ``payouts``, for callers that enrich a slice of the rows.
    """
    attrs = merchant_attributes(industries, countries)
    flags = platform_new_flags(payouts, rules.new_platform_cutoff) if platform_flags is None else platform_flags
    recipient_side = attrs.select(
        F.col("merchant_id").alias("_rid"),
        F.col("industry").alias("recipient_industry"),
        F.col("country").alias("recipient_country"),
    )
    platform_side = (
        flags.select("platform_id", "new_platform")
        .join(attrs, F.col("platform_id") == F.col("merchant_id"), "left")
        .select(
            F.col("platform_id").alias("_pid"),
            F.col("industry").alias("platform_industry"),
            F.col("country").alias("platform_country"),
            "new_platform",
        )
    )
    recipient_side = broadcast_if_small(recipient_side)
    platform_side = broadcast_if_small(platform_side)
    columns = payouts.columns
    joined = payouts.join(recipient_side, F.col("recipient_id") == F.col("_rid"), "left").join(
        platform_side, F.col("platform_id").eqNullSafe(F.col("_pid")), "left"
    )
    return joined.select(
        *[F.col(c) for c in columns],
        "recipient_industry",
        "recipient_country",
        "platform_industry",
        "platform_country",
        F.when(F.col("amount") < 0, 1).otherwise(0).cast("int").alias("is_refund"),
        F.dayofweek(utc_day("date")).cast("int").alias("day_of_week"),
        F.col("new_platform").cast("int").alias("new_platform"),
    )
