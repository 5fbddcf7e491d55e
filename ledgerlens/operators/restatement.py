"""How late payouts restate the volume of closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_end, month_start, utc_day
from ledgerlens.operators.quality import dedup_payouts


def monthly_volume_as_known(payouts: DataFrame) -> DataFrame:
    """Each month's payouts and amount as known at every month end since.

    Payouts are first summed by month and month of arrival; the running totals
    then work on that small table, whatever the number of payouts.
    """
    day = utc_day("date")
    arrivals = (
        dedup_payouts(payouts)
        .where(F.col("date").isNotNull())
        .select(month_start(day).alias("month"), month_end(utc_day("received_at")).alias("_received"), "amount")
        .groupBy("month", F.greatest(month_end("month"), F.col("_received")).alias("as_of"))
        .agg(F.count(F.lit(1)).alias("_payouts"), F.sum("amount").alias("_amount"), F.max("_received").alias("_last"))
        # One row per pair of months: small enough for a single window.
        .withColumn("_last", F.max("_last").over(Window.partitionBy()))
    )
    month_ends = F.transform(
        F.sequence("month", month_start("_last"), F.expr("INTERVAL 1 MONTH")), lambda first: F.last_day(first)
    )
    grid = (
        arrivals.where(F.col("month") <= F.col("_last"))
        .select("month", "_last")
        .distinct()
        .select("month", F.explode(month_ends).alias("as_of"))
    )
    by_month = Window.partitionBy("month").orderBy("as_of")
    return (
        grid.join(arrivals.drop("_last"), ["month", "as_of"], "left")
        .select(
            "month",
            "as_of",
            F.coalesce(F.sum("_payouts").over(by_month), F.lit(0)).cast("long").alias("payouts"),
            F.coalesce(F.sum("_amount").over(by_month), F.lit(0)).cast("long").alias("amount"),
        )
        .withColumn("amount_change", F.col("amount") - F.lag("amount").over(by_month))
    )
