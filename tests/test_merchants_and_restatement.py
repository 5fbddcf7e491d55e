"""Hand-worked cases of merchant resolution, restated months and stop risk."""

import datetime as dt
import random

from ledgerlens.operators.merchants import resolve_merchants
from ledgerlens.operators.restatement import monthly_volume_as_known
from ledgerlens.operators.stop_risk import platform_stop_risk
from ledgerlens.sources.schemas import COUNTRIES, INDUSTRIES, PAYOUTS

UTC = dt.timezone.utc


def payout(number, platform, day, received=None, amount=100):
    def at(d):
        return dt.datetime(d.year, d.month, d.day, 12, tzinfo=UTC)

    return number, at(day), platform, "r", 1, amount, at(received or day)


def test_merchants_get_one_label_in_its_usual_spelling(spark):
    industries = [("m1", "Retail"), (" M1\t", "retail "), ("m1", "Media"), ("m2", "RETAIL"), ("m3", "Retail"), ("m4", " "), (None, "Media")]
    countries = [("m1", "US"), ("m2", "GB"), ("M2", "FR"), ("m5", None)]
    found = resolve_merchants(spark.createDataFrame(industries, INDUSTRIES), spark.createDataFrame(countries, COUNTRIES))
    assert sorted(map(tuple, found.collect())) == [
        ("m1", "Retail", "US", True),
        ("m2", "Retail", "FR", True),
        ("m3", "Retail", None, False),
        ("m4", None, None, False),
        ("m5", None, None, False),
    ]


def test_late_payouts_restate_a_closed_month(spark):
    d = dt.date
    rows = [
        payout(1, "p", d(2018, 1, 5)),
        payout(1, "p", d(2018, 1, 5)),
        payout(2, "p", d(2018, 1, 31), d(2018, 3, 1), 50),
        payout(3, "p", d(2018, 3, 2)),
    ]
    found = monthly_volume_as_known(spark.createDataFrame(rows, PAYOUTS)).orderBy("month", "as_of").collect()
    assert list(map(tuple, found)) == [
        (d(2018, 1, 1), d(2018, 1, 31), 1, 100, None),
        (d(2018, 1, 1), d(2018, 2, 28), 1, 100, 0),
        (d(2018, 1, 1), d(2018, 3, 31), 2, 150, 50),
        (d(2018, 3, 1), d(2018, 3, 31), 1, 100, None),
    ]


def test_stop_risk_ranks_fading_platforms_first_and_never_looks_ahead(spark):
    rng = random.Random(1)
    rows, start = [], dt.date(2018, 1, 1)
    for platform in range(120):
        end = rng.randrange(30, 500)
        # Made-up platforms pay ever more rarely before they stop.
        rows += [
            payout(len(rows), f"p{platform}", start + dt.timedelta(days=day))
            for day in range(365 + 31)
            if day < end and rng.random() < min(1.0, (end - day) / 60)
        ]
    first, last = dt.date(2018, 6, 30), dt.date(2018, 12, 31)

    def risks(kept):
        return platform_stop_risk(spark.createDataFrame(kept, PAYOUTS), first, last).collect()

    found = risks(rows)
    stopped = [r.risk for r in found if r.stopped]
    going = [r.risk for r in found if not r.stopped]
    assert len(stopped) >= 30 and all(0 <= r.risk <= 1 for r in found)
    wins = sum((a > b) + (a == b) / 2 for a in stopped for b in going)
    assert wins / (len(stopped) * len(going)) >= 0.7

    cut = dt.date(2018, 9, 30)
    known = {(r.month_end, r.platform_id): r.risk for r in found if r.month_end <= cut}
    earlier = risks([r for r in rows if r[1].date() <= cut])
    assert {(r.month_end, r.platform_id): r.risk for r in earlier if r.month_end <= cut} == known
