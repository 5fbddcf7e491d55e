"""Recipient concentration and lifecycle returns on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F
from ledgerlens.operators.lifecycle import reactivation_events, reactivations_by_month


def _payouts(spark, rows):
    return spark.createDataFrame(rows, "platform_id string, recipient_id string, date string, amount long").select(
        "platform_id", "recipient_id", F.to_timestamp("date").alias("date"), "amount"
    )


def test_returns_need_a_lapsed_day_before(spark):
    labels = [
        ("p1", "2018-01-01", "Unactivated"),
        ("p1", "2018-01-02", "Activated"),  # first activation, not a return
        ("p1", "2018-01-03", "Abandoned"),
        ("p1", "2018-01-04", "Activated"),  # return
        ("p1", "2018-01-05", "Established"),
        ("p1", "2018-01-06", "Un-Established"),
        ("p1", "2018-02-01", "Established"),  # return
        ("p2", "2018-01-31", "Abandoned"),
        ("p2", "2018-02-02", "Established"),  # return, the next grid day
        ("p3", "2018-02-01", "Abandoned"),  # never returns
    ]
    categorized = spark.createDataFrame(labels, "platform_id string, date string, product_adoption_category string").select(
        F.to_date("date").alias("date"), "platform_id", "product_adoption_category"
    )
    events = sorted((r.platform_id, r.date, r.from_category, r.to_category) for r in reactivation_events(categorized).collect())
    assert events == [
        ("p1", dt.date(2018, 1, 4), "Abandoned", "Activated"),
        ("p1", dt.date(2018, 2, 1), "Un-Established", "Established"),
        ("p2", dt.date(2018, 2, 2), "Abandoned", "Established"),
    ]
    monthly = {r.date: tuple(r)[1:] for r in reactivations_by_month(reactivation_events(categorized)).collect()}
    assert monthly == {dt.date(2018, 1, 31): (1, 1, 1, 0), dt.date(2018, 2, 28): (2, 2, 0, 2)}
