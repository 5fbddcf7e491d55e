"""How likely each active platform is to stop paying next month.

Platforms are compared with those that behaved alike at earlier month ends:
alike in the days since their last payout and in the number of days with a
payout during the last 29. The share of those that stopped is the risk. Only
outcomes that were known at a month end count towards its risks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_lit, month_end, utc_day

WINDOW_DAYS = 28
# Upper ends of the bands that platforms are grouped by.
SILENT_DAYS = (0, 1, 2, 4, 7, 11, 16, 22)
PAYING_DAYS = (1, 2, 3, 5, 8, 12, 18)
# How many platforms of the wider group weigh as much as the group's own.
PRIOR_WEIGHT = 5.0


def _band(value: str, ends: tuple[int, ...]):
    return sum((F.col(value) > end).cast("int") for end in ends)


def active_platforms(payouts: DataFrame) -> DataFrame:
    """``(month_end, platform_id, silent, paying, stopped)`` of every platform
    with a payout on the month end or the 28 days before."""
    days = (
        payouts.where(F.col("platform_id").isNotNull() & F.col("date").isNotNull())
        .select("platform_id", utc_day("date").alias("day"))
        .distinct()
    )
    ends = F.array_distinct(F.array(month_end("day"), month_end(F.date_add("day", WINDOW_DAYS))))
    age = F.datediff("month_end", "day")
    seen = (
        days.select("platform_id", "day", F.explode(ends).alias("month_end"))
        .groupBy("platform_id", "month_end")
        .agg(
            F.min(F.when(age <= WINDOW_DAYS, age)).alias("silent"),
            F.count(F.when(age <= WINDOW_DAYS, 1)).alias("paying"),
        )
        .where("paying > 0")
    )
    months = days.select("platform_id", F.last_day(F.add_months(F.trunc("day", "month"), -1)).alias("month_end")).distinct()
    return seen.join(months.withColumn("_paid", F.lit(1)), ["platform_id", "month_end"], "left").select(
        "month_end", "platform_id", "silent", "paying", F.col("_paid").isNull().cast("int").alias("stopped")
    )


def platform_stop_risk(payouts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(month_end, platform_id, stopped, risk)`` for month ends from ``first`` to ``last``."""
    platforms = active_platforms(payouts).withColumns(
        {"_silent": _band("silent", SILENT_DAYS), "_paying": _band("paying", PAYING_DAYS)}
    )
    # One row per month end and pair of bands, so all that follows is small.
    outcomes = platforms.groupBy("month_end", "_silent", "_paying").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stopped").alias("_stops")
    )
    scored = outcomes.where(F.col("month_end").between(date_lit(first), date_lit(last))).select("month_end", "_silent", "_paying")
    # The following month has to be over before an outcome is known.
    known = outcomes.select(
        F.col("month_end").alias("_past"), F.col("_silent").alias("_s"), F.col("_paying").alias("_p"), "_n", "_stops"
    )
    own = (F.col("_s") == F.col("_silent")) & (F.col("_p") == F.col("_paying"))
    near = (F.abs(F.col("_s") - F.col("_silent")) <= 1) & (F.abs(F.col("_p") - F.col("_paying")) <= 1)

    def rate(condition, prior):
        stops = F.coalesce(F.sum(F.when(condition, F.col("_stops"))), F.lit(0))
        count = F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
        return (stops + PRIOR_WEIGHT * prior) / (count + PRIOR_WEIGHT)

    # Before anything is learned, the risk falls with the number of paying days.
    start = 1 / (F.lit(2.0) + F.col("_paying"))
    risks = (
        scored.join(F.broadcast(known), F.col("_past") < F.trunc("month_end", "month"), "left")
        .groupBy("month_end", "_silent", "_paying")
        .agg(rate(own, rate(near, start)).alias("risk"))
    )
    return platforms.join(F.broadcast(risks), ["month_end", "_silent", "_paying"]).select(
        "month_end", "platform_id", "stopped", F.col("risk").cast("double").alias("risk")
    )
