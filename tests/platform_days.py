"""The platform lifecycle computed one platform and one day at a time."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

PERIOD = [dt.date(2018, 1, 1) + dt.timedelta(n) for n in range(365)]
COLUMNS = [
    "total_amount", "transactions", "recipients", "total_amount_cumulative", "transactions_cumulative", "distinct_recipients_last_28d",
    "distinct_recipients_to_date", "total_amount_last_28d", "is_activated", "is_established", "is_abandoned", "is_unestablished",
]


def life(payouts: list, copies: Counter) -> dict:
    """The days of one platform. A payout counts once per listing of its recipient."""
    by_day = defaultdict(list)
    for p in payouts:
        by_day[p.day].append(p)
    days, activated, established = {}, False, False
    amounts, people, sent, moved = [], [], 0, 0
    for day in PERIOD:
        if day < min(by_day):
            continue
        rows = by_day.get(day, [])
        known = [p.amount * copies[p.recipient_id] for p in rows if p.amount is not None]
        amounts.append(sum(known) if known else None)
        people.append(len({p.recipient_id for p in rows} - {None}))
        count = sum((p.count or 0) * copies[p.recipient_id] for p in rows)
        sent, moved = sent + (amounts[-1] or 0), moved + count
        window = [a for a in amounts[-29:] if a is not None]
        recent = sum(window) if window else None
        active, big = sent >= 10_000 and sum(people) >= 5, recent is not None and recent >= 100_000 and sum(people) >= 5
        activated, established = activated or active, established or big
        low, lower = recent is not None and recent < 100_000, recent is not None and recent < 10_000
        days[day] = (
            amounts[-1] or 0, count, people[-1], sent, moved, sum(people[-29:]), sum(people), recent,
            int(active), int(big), int(lower and activated), int(low and established),
        )
    return days


def assert_days_match(spark, base: str, batch) -> None:
    """Daily metrics, exact recipients and monthly totals of all platforms that are listed once at most."""
    read = {name: spark.read.parquet(f"{base}/{name}.parquet").collect() for name in ("industries", "countries")}
    listed = {name: Counter(r.merchant_id for r in rows) for name, rows in read.items()}
    payouts = defaultdict(list)
    frame = spark.read.parquet(f"{base}/payouts.parquet").where("date is not null and platform_id is not null")
    for p in frame.selectExpr("platform_id", "recipient_id", "amount", "count", "cast(date as date) as day").toPandas().astype(object).itertuples():
        clean = {k: None if v is None or v != v else v for k, v in p._asdict().items()}
        payouts[p.platform_id].append(p._replace(**{k: clean[k] for k in ("recipient_id", "amount", "count")}))
    recipients = {p.recipient_id for rows in payouts.values() for p in rows}
    copies = Counter({r: max(1, listed["industries"][r]) * max(1, listed["countries"][r]) for r in recipients})
    once = [p for p in payouts if all(names[p] <= 1 for names in listed.values())]
    expected = {(p, day): row for p in once for day, row in life(payouts[p], copies).items()}
    found = {(r.platform_id, r.date): tuple(r[c] for c in COLUMNS) for r in batch.platform_daily_metrics(spark, base).collect()}
    assert len(once) > 3 and expected
    for key, row in expected.items():
        assert found[key] == row, key
    assert {k for k in found if k[0] in once} == set(expected)

    exact = {(r.platform_id, r.date): (r.distinct_recipients_last_28d, r.distinct_recipients_to_date) for r in batch.platform_rolling_exact_recipients(spark, base).collect()}
    for platform in once:
        seen = {(p.recipient_id, p.day) for p in payouts[platform] if p.recipient_id is not None}
        for day in (dt.date(2018, 2, 28), dt.date(2018, 7, 1), dt.date(2018, 12, 31)):
            if (platform, day) in expected:
                recent = {r for r, d in seen if day - dt.timedelta(29) < d <= day}
                assert exact[platform, day] == (len(recent), len({r for r, d in seen if d <= day})), (platform, day)

    report = {r.date: r for r in batch.monthly_growth_report(spark, base).collect()}
    for day, row in report.items():
        assert row.num_platforms == len({p for p, d in found if d == day and p is not None})
