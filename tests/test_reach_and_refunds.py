"""Recipient estimates against exact counts, and refunds against a plain loop."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from compare import duckdb_over
from ledgerlens.operators.growth_bridge import volume_growth_bridge
from ledgerlens.operators.reach import recipient_days, recipients_in_periods
from ledgerlens.plans import explore
from ledgerlens.plans.explore_sql import EXACT_RECIPIENT_REACH
from ledgerlens.sources.schemas import COUNTRIES, INDUSTRIES, PAYOUTS
from ledgerlens.sources.tables import read_input

DATA_DIR = os.environ["TEST_DATA_DIR"]
START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def payout(number, hours, amount, platform="p", recipient="r"):
    at = START + dt.timedelta(hours=hours)
    return number, at, platform, recipient, 1, amount, at


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recipient_estimates_are_close(spark, folder):
    base = f"{DATA_DIR}/{folder}"
    exact = {tuple(row[:4]): row[4] for row in duckdb_over(base).sql(EXACT_RECIPIENT_REACH).fetchall()}
    found = {tuple(row)[:4]: row.approx_recipients for row in explore.recipient_reach(spark, base).collect()}
    assert {k[:2] + (str(k[2])[:10], k[3]) for k in exact} == {k[:2] + (str(k[2]), k[3]) for k in found}
    close = {k[:2] + (str(k[2]), k[3]): v for k, v in found.items()}
    errors = sorted(abs(close[k[:2] + (str(k[2])[:10], k[3])] / n - 1) for k, n in exact.items())
    assert errors[-1] <= 0.15 and errors[int(0.95 * len(errors))] <= 0.05


def test_recipients_of_a_named_period(spark):
    rows = [payout(1, 0, 5, recipient="a"), payout(1, 0, 5, recipient="a"), payout(2, 24, 5, recipient="a"), payout(3, 48, 5, recipient="b")]
    summaries = recipient_days(
        spark.createDataFrame(rows, PAYOUTS),
        spark.createDataFrame([("p", "Retail"), ("p", "Media")], INDUSTRIES),
        spark.createDataFrame([("a", "US"), ("b", None)], COUNTRIES),
    )
    periods = spark.createDataFrame([(dt.date(2018, 1, 2), 2), (dt.date(2018, 1, 3), 2)], "period_end date, days int")
    found = {(r.scope, r.scope_value, r.period_end.day): r.approx_recipients for r in recipients_in_periods(summaries, periods).collect()}
    assert found == {
        ("all", None, 2): 1, ("country", "US", 2): 1, ("industry", "Retail", 2): 1, ("industry", "Media", 2): 1,
        ("all", None, 3): 2, ("country", "US", 3): 1, ("country", None, 3): 1, ("industry", "Retail", 3): 2, ("industry", "Media", 3): 2,
    }


def oldest_first(rows):
    """The matches that a loop over each pair's payouts finds."""
    pairs = defaultdict(list)
    for number, at, platform, recipient, _, amount, _ in {row[0]: row for row in rows}.values():
        if None not in (at, platform, recipient, amount):
            pairs[platform, recipient].append((at, number, amount))
    found = []
    for line in pairs.values():
        left = []
        for at, number, amount in sorted(line):
            if amount > 0:
                left.append([at, number, amount])
            wanted = max(-amount, 0)
            while wanted and left:
                taken = min(wanted, left[0][2])
                found.append((number, left[0][1], taken, (at.date() - left[0][0].date()).days))
                wanted -= taken
                left[0][2] -= taken
                if not left[0][2]:
                    left.pop(0)
            if wanted:
                found.append((number, None, wanted, None))
    return found


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0], row[1] is None, row[1] or 0))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refunds_of_the_stored_payouts(spark, folder):
    base = f"{DATA_DIR}/{folder}"
    payouts = read_input(spark, base, "payouts")
    assert ordered(explore.refunds_matched(spark, base).collect()) == ordered(oldest_first(map(tuple, payouts.collect())))


def test_each_driver_of_the_growth_bridge(spark):
    month = 31 * 24
    rows = [
        payout(1, 0, 10, "stops"), payout(2, 0, 10, "returns"), payout(3, 2 * month, 7, "returns"),
        payout(4, 0, 10, "grows"), payout(5, month, 15, "grows"), payout(6, 2 * month, 15, "grows"),
    ]
    found = sorted((r.month.month, r.driver, r.platforms, r.amount_change) for r in volume_growth_bridge(spark.createDataFrame(rows, PAYOUTS)).collect())
    assert found == [
        (1, "new", 3, 30), (2, "grown", 1, 5), (2, "stopped", 2, -20), (3, "returned", 1, 7), (3, "shrunk", 1, 0),
    ]
