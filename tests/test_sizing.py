"""Broadcast hints only for tables measured to fit the threshold."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.sizing import broadcast_if_small, measured_bytes, parse_bytes
from ledgerlens.operators.enrich import enrich_payouts


def test_parse_bytes():
    assert parse_bytes("10485760b") == 10485760
    assert parse_bytes("10m") == 10 << 20
    assert parse_bytes("2GB") == 2 << 30
    assert parse_bytes("-1") == -1
    with pytest.raises(ValueError):
        parse_bytes("ten")


def test_measured_bytes_counts_rows_and_strings(spark):
    df = spark.createDataFrame([("abc", 1), (None, 2), ("", None)], "s string, n long")
    # Two columns: 8-byte bitmap + 2 slots per row; strings add length + 8.
    assert measured_bytes(df) == 3 * 24 + (3 + 8) + (0 + 8)
    assert measured_bytes(df.where(F.lit(False))) == 0


def _is_broadcast_hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_hint_follows_measurement(spark):
    df = spark.range(100).select(F.col("id"), F.lit("x" * 50).alias("s"))
    assert _is_broadcast_hinted(broadcast_if_small(df, limit=1 << 20))
    assert not _is_broadcast_hinted(broadcast_if_small(df, limit=1000))
    assert not _is_broadcast_hinted(broadcast_if_small(df, limit=-1))


def test_enrichment_same_with_and_without_broadcast(spark):
    payouts = spark.createDataFrame(
        [
            (1, "2018-01-05 10:00:00", "p1", "r1", 1, 500, "2018-01-05 11:00:00"),
            (2, "2018-03-05 10:00:00", "p2", "r9", 2, -20, "2018-03-05 11:00:00"),
            (3, "2018-04-05 10:00:00", None, "r1", 1, 70, "2018-04-05 11:00:00"),
            (3, "2018-04-05 10:00:00", None, "r1", 1, 70, "2018-04-05 11:00:00"),
            (4, "2018-04-06 10:00:00", "p1", None, 1, 10, "2018-04-06 11:00:00"),
        ],
        "payout_id long, date string, platform_id string, recipient_id string, count long, amount long, received_at string",
    ).select(
        "payout_id", F.to_timestamp("date").alias("date"), "platform_id", "recipient_id", "count", "amount",
        F.to_timestamp("received_at").alias("received_at"),
    )
    industries = spark.createDataFrame([("p1", "Education"), ("r1", "Retail"), ("r1", "Travel")], "merchant_id string, industry string")
    countries = spark.createDataFrame([("p1", "US"), ("r1", "CA"), ("p2", "GB")], "merchant_id string, country string")
    small = enrich_payouts(payouts, industries, countries)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich_payouts(payouts, industries, countries)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        rows_shuffled = sorted(map(tuple, shuffled.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    rows_small = sorted(map(tuple, small.collect()), key=repr)
    assert rows_small == rows_shuffled
    # Payout 1 meets two industry rows of r1, so it appears twice.
    assert sum(1 for r in rows_small if r[0] == 1) == 2
