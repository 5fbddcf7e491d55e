"""Exact results when one platform holds a third of all payout rows.

The payouts of the smallest dataset are extended with a copy of half of its
rows under one made-up platform id, so that platform pays a third of all
rows on many days and recipients; a few odd rows (NULL recipient, NULL
amount, a repeated record) are added to it.  The lifecycle table, the exact
rolling recipients and the growth report must still equal their DuckDB
statements.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_over
from ledgerlens.plans import batch
from platform_days import assert_days_match

HOT = "hot_platform_made_up_for_test"


@pytest.fixture(scope="module")
def hot_base(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    payouts = spark.read.parquet(f"{sf0001}/payouts.parquet")
    top = payouts.agg(F.max("payout_id")).first()[0]
    half = payouts.where(F.col("payout_id") % 2 == 0)
    hot = half.select(
        (F.col("payout_id") + top + 1).alias("payout_id"),
        "date",
        F.lit(HOT).alias("platform_id"),
        "recipient_id",
        "count",
        "amount",
        "received_at",
    )
    odd = hot.limit(3).select(
        (F.col("payout_id") + 10 * top).alias("payout_id"),
        "date",
        "platform_id",
        F.lit(None).cast("string").alias("recipient_id"),
        "count",
        F.lit(None).cast("long").alias("amount"),
        "received_at",
    )
    repeated = hot.limit(2)
    payouts.unionByName(hot).unionByName(odd).unionByName(repeated).write.parquet(f"{base}/payouts.parquet")
    spark.read.parquet(f"{sf0001}/industries.parquet").unionByName(
        spark.createDataFrame([(HOT, "Education")], "merchant_id string, industry string")
    ).write.parquet(f"{base}/industries.parquet")
    spark.read.parquet(f"{sf0001}/countries.parquet").unionByName(
        spark.createDataFrame([(HOT, "US")], "merchant_id string, country string")
    ).write.parquet(f"{base}/countries.parquet")
    for name in ("scenario_draws", "holiday_calendar"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    return base


def test_hot_platform_holds_a_third(spark, hot_base):
    payouts = spark.read.parquet(f"{hot_base}/payouts.parquet")
    share = payouts.where(F.col("platform_id") == HOT).count() / payouts.count()
    assert 0.3 < share < 0.4


def test_lifecycle_with_hot_platform(spark, hot_base):
    assert_days_match(spark, hot_base, batch)
