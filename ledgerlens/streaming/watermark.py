"""Event-time daily platform totals that finalize days and drop late payouts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.dates import utc_day
from ledgerlens.streaming.store import payout_stream

ALLOWED_LATENESS = "3 days"


def start_final_daily_totals(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    lateness: str = ALLOWED_LATENESS,
    files_per_trigger: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily totals per platform, emitted once per day when the event-time
    watermark (latest payout date seen minus ``lateness``) passes the day.

    Payouts whose day is already final when they arrive are dropped, which
    keeps the state to a few open days per platform.  Re-delivered copies are
    removed within the same watermark.
    """
    rows = (
        payout_stream(spark, landing, files_per_trigger)
        .where(F.col("platform_id").isNotNull() & F.col("date").isNotNull())
        .withWatermark("date", lateness)
        .dropDuplicatesWithinWatermark(["payout_id"])
    )
    daily = rows.groupBy("platform_id", F.window("date", "1 day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("count")).alias("transactions"),
        F.sum("amount").alias("amount"),
    )
    out = daily.select("platform_id", utc_day(F.col("window.start")).alias("day"), "rows", "transactions", "amount")
    writer = (
        out.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
