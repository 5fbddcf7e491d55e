"""What moved the payout volume from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start, utc_day
from ledgerlens.operators.quality import dedup_payouts


def volume_growth_bridge(payouts: DataFrame) -> DataFrame:
    """``(month, driver, platforms, amount_change)``; a month's changes add up to that of the total volume.

    Platforms are ``new``, ``returned`` after a month or more without payouts,
    ``grown``, ``shrunk`` (also if unchanged) or ``stopped``. The window runs
    over one row per platform and month.
    """
    monthly = (
        dedup_payouts(payouts)
        .where("date IS NOT NULL AND platform_id IS NOT NULL")
        .groupBy("platform_id", month_start(utc_day("date")).alias("month"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("volume"))
    )
    history = Window.partitionBy("platform_id").orderBy("month")
    following = F.add_months("month", 1)
    known = monthly.select(
        "month",
        "volume",
        F.lag("month").over(history).alias("last_month"),
        F.lag("volume").over(history).alias("last_volume"),
        (F.lead("month").over(history) == following).alias("goes_on"),
    )
    went_on = F.col("last_month") == F.add_months("month", -1)
    driver = (
        F.when(F.col("last_month").isNull(), "new")
        .when(~went_on, "returned")
        .when(F.col("volume") > F.col("last_volume"), "grown")
        .otherwise("shrunk")
    )
    change = F.col("volume") - F.when(went_on, F.col("last_volume")).otherwise(0)
    present = F.struct("month", driver.alias("driver"), change.alias("change"))
    stop = F.struct(following.alias("month"), F.lit("stopped").alias("driver"), (-F.col("volume")).alias("change"))
    steps = F.when(F.coalesce("goes_on", F.lit(False)), F.array(present)).otherwise(F.array(present, stop))
    bridge = (
        known.select(F.inline(steps))
        .groupBy("month", "driver")
        .agg(F.count(F.lit(1)).alias("platforms"), F.sum("change").alias("amount_change"))
    )
    # Nobody has stopped yet in the month after the last one; at most five rows a month are left here.
    latest = F.max(F.when(F.col("driver") != "stopped", F.col("month"))).over(Window.partitionBy())
    return bridge.withColumn("latest", latest).where("month <= latest").drop("latest")
