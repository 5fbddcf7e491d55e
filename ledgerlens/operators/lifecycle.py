"""Daily adoption lifecycle of every platform.

The grid has one cell per platform and period day from the platform's first
payout day (the earliest day of any of its rows) to the period end.  All
running and rolling measures are computed at cell level, where a platform
has at most one row per day, so every window is partitioned by platform and
bounded by the period length however many payouts a platform makes.  Only
at the end is a cell expanded into one row per (industry, country) pairing
seen that day, which duplicate dimension rows can make more than one.

Windows ending at the current row treat same-day rows as peers; at cell
level that is the same as a row frame.

Functions that take ``enriched`` payouts also take the rows of
``operators.platform_days``, which are already summed by platform and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_PERIOD, DEFAULT_RULES, LifecycleRules, Period
from ledgerlens.functions.dates import date_lit, day_sequence, in_period, instant_in_period, month_end, utc_day

ADOPTION_CATEGORIES = ("Established", "Abandoned", "Un-Established", "Activated", "Unactivated")

DAILY_ACTIVITY_COLUMNS = [
    "date",
    "platform_id",
    "platform_industry",
    "platform_country",
    "total_amount",
    "transactions",
    "recipients",
]
CUMULATIVE_COLUMNS = DAILY_ACTIVITY_COLUMNS + [
    "first_transaction_date",
    "is_first_transaction_date",
    "is_new_platform_2018",
    "total_amount_cumulative",
    "transactions_cumulative",
    "max_daily_amount_to_date",
    "distinct_recipients_last_28d",
    "total_amount_last_28d",
    "distinct_recipients_to_date",
    "is_activated",
    "is_established",
]
DAILY_METRICS_COLUMNS = CUMULATIVE_COLUMNS + [
    "is_unactivated",
    "is_abandoned",
    "is_unestablished",
    "is_activation_date",
    "days_to_activation",
]


def _flag(condition) -> F.Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(condition, 1).otherwise(0).cast("int")


def platform_cells(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``(platform_id, date)`` for every period day on or after the platform's
    first day; NULL platform_id is one platform.  A platform first seen after
    the period has no cells."""
    first = enriched.groupBy("platform_id").agg(F.min(utc_day("date")).alias("first_day"))
    return first.where(F.col("first_day") <= date_lit(period.end)).select(
        "platform_id",
        F.explode(day_sequence(F.greatest(F.col("first_day"), date_lit(period.start)), period.end)).alias("date"),
    )


def _recipients(facts: DataFrame) -> F.Column:
    """Different recipients within one platform day: counted, or as stored in the daily table."""
    return F.max("recipients") if "recipients" in facts.columns else F.countDistinct("recipient_id")


def _period_facts(enriched: DataFrame, period: Period) -> DataFrame:
    day = utc_day("date")
    return enriched.where(
        instant_in_period("date", period.start, period.end) & in_period(day, period.start, period.end) & F.col("platform_id").isNotNull()
    ).select(
        "platform_id",
        day.alias("date"),
        "platform_industry",
        "platform_country",
        "recipients" if "recipients" in enriched.columns else "recipient_id",
        "amount",
        F.col("count"),
    )


def _group_sums(facts: DataFrame) -> DataFrame:
    """Per platform, day and (industry, country): amount, transactions, recipients."""
    return facts.groupBy("platform_id", "date", "platform_industry", "platform_country").agg(
        F.sum("amount").alias("g_amount"),
        F.sum(F.col("count")).alias("g_transactions"),
        _recipients(facts).alias("g_recipients"),
    )


def _day_totals(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Per platform and day: distinct recipients ``r``, net amount ``a``
    (NULL when no amount), transactions, and the largest group amount."""
    days = facts.groupBy("platform_id", "date").agg(
        _recipients(facts).alias("r"),
        F.sum("amount").alias("a"),
        F.sum(F.col("count")).alias("tx"),
    )
    best = groups.groupBy("platform_id", "date").agg(F.max(F.coalesce("g_amount", F.lit(0))).alias("best_group"))
    return days.join(best, ["platform_id", "date"], "inner")


def _expand(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per cell and (industry, country) group; a cell without rows
    keeps one row with NULL attributes and zero measures."""
    return cells.join(groups, ["platform_id", "date"], "left").withColumns(
        {
            "total_amount": F.coalesce(F.col("g_amount"), F.lit(0)).cast("long"),
            "transactions": F.coalesce(F.col("g_transactions"), F.lit(0)).cast("long"),
            "recipients": F.coalesce(F.col("g_recipients"), F.lit(0)).cast("long"),
        }
    )


def platform_daily_activity(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Zero-filled daily amount, transactions and recipients of each platform
    from its first payout day to the period end."""
    groups = _group_sums(_period_facts(enriched, period))
    return _expand(platform_cells(enriched, period), groups).select(*DAILY_ACTIVITY_COLUMNS)


def _cell_metrics(enriched: DataFrame, period: Period, rules: LifecycleRules) -> tuple[DataFrame, DataFrame]:
    """Cell-level lifecycle measures and the per-group sums to expand them with."""
    facts = _period_facts(enriched, period)
    groups = _group_sums(facts)
    totals = _day_totals(facts, groups)
    cells = platform_cells(enriched, period).join(totals, ["platform_id", "date"], "left")

    by_platform = Window.partitionBy("platform_id")
    ordered = by_platform.orderBy("date")
    rolling = ordered.rowsBetween(-rules.window_preceding, Window.currentRow)
    to_date = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_platform = F.col("platform_id").isNotNull()
    first = F.min("date").over(by_platform)
    is_new = first >= date_lit(rules.cohort_cutoff)

    cells = cells.select(
        "platform_id",
        "date",
        F.sum(F.coalesce("r", F.lit(0))).over(rolling).alias("roll_r"),
        F.sum(F.coalesce("r", F.lit(0))).over(to_date).alias("todate_r"),
        F.sum("a").over(rolling).alias("roll_a"),
        F.when(is_new, first).alias("first_transaction_date"),
        _flag(is_new & (F.col("date") == first)).alias("is_first_transaction_date"),
        _flag(is_new).alias("is_new_platform_2018"),
        first.alias("_first"),
        F.sum(F.coalesce("a", F.lit(0))).over(to_date).cast("long").alias("total_amount_cumulative"),
        F.sum(F.coalesce("tx", F.lit(0))).over(to_date).cast("long").alias("transactions_cumulative"),
        F.max(F.coalesce("best_group", F.lit(0))).over(to_date).cast("long").alias("max_daily_amount_to_date"),
    )
    cells = cells.withColumns(
        {
            "distinct_recipients_last_28d": F.when(has_platform, F.col("roll_r")),
            "total_amount_last_28d": F.when(has_platform, F.col("roll_a")),
            "distinct_recipients_to_date": F.when(has_platform, F.col("todate_r")),
        }
    )
    rolling_amount = F.col("total_amount_last_28d")
    if rules.dormant_as_zero:
        rolling_amount = F.coalesce(rolling_amount, F.lit(0))
    enough_recipients = F.col("distinct_recipients_to_date") >= rules.min_recipients
    cells = cells.withColumns(
        {
            "is_activated": _flag((F.col("total_amount_cumulative") >= rules.activation_amount) & enough_recipients),
            "is_established": _flag((rolling_amount >= rules.establishment_amount) & enough_recipients),
        }
    )
    activated_on = F.min(F.when(F.col("is_activated") == 1, F.col("date"))).over(by_platform)
    marker = F.when(F.col("is_activated") == 1, activated_on).otherwise(F.col("_first"))
    cells = cells.withColumns(
        {
            "is_unactivated": (1 - F.col("is_activated")).cast("int"),
            "is_abandoned": _flag(
                (rolling_amount < rules.activation_amount) & (F.max("is_activated").over(to_date) > 0)
            ),
            "is_unestablished": _flag(
                (rolling_amount < rules.establishment_amount) & (F.max("is_established").over(to_date) > 0)
            ),
            "is_activation_date": _flag(F.col("date") == marker),
            "days_to_activation": F.datediff(marker, F.col("first_transaction_date")).cast("int"),
        }
    )
    return cells, groups


def platform_rolling_activity(
    enriched: DataFrame, period: Period = DEFAULT_PERIOD, rules: LifecycleRules = DEFAULT_RULES
) -> DataFrame:
    """Per cell: recipients and amount over the current day and the
    ``window_preceding`` days before it, and recipients to date, each summed
    from daily distinct counts (one recipient paid on five days counts 5).
    The rolling amount is NULL when no payout fell in the window."""
    facts = _period_facts(enriched, period)
    days = facts.groupBy("platform_id", "date").agg(
        _recipients(facts).alias("r"), F.sum("amount").alias("a")
    )
    ordered = Window.partitionBy("platform_id").orderBy("date")
    rolling = ordered.rowsBetween(-rules.window_preceding, Window.currentRow)
    to_date = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        platform_cells(enriched, period)
        .join(days, ["platform_id", "date"], "left")
        .select(
            "date",
            "platform_id",
            F.sum(F.coalesce("r", F.lit(0))).over(rolling).alias("distinct_recipients_last_28d"),
            F.sum(F.coalesce("r", F.lit(0))).over(to_date).alias("distinct_recipients_to_date"),
            F.sum("a").over(rolling).alias("total_amount_last_28d"),
        )
    )


def platform_daily_metrics(
    enriched: DataFrame, period: Period = DEFAULT_PERIOD, rules: LifecycleRules = DEFAULT_RULES
) -> DataFrame:
    """The full daily lifecycle table: activity, running totals, rolling
    measures, activation, establishment, abandonment and activation timing.

    ``is_activation_date`` marks the first activated day on activated rows and
    the first grid day on the others, so a late activator has two marked days
    and a platform that never activates has one, with 0 days to activation.
    """
    cells, groups = _cell_metrics(enriched, period, rules)
    return _expand(cells, groups).select(*DAILY_METRICS_COLUMNS)


def platform_cumulative_metrics(
    enriched: DataFrame, period: Period = DEFAULT_PERIOD, rules: LifecycleRules = DEFAULT_RULES
) -> DataFrame:
    """Daily activity rows with first-date flags, running totals, rolling
    measures and the activated and established flags."""
    cells, groups = _cell_metrics(enriched, period, rules)
    return _expand(cells, groups).select(*CUMULATIVE_COLUMNS)


def adoption_category(metrics: DataFrame) -> DataFrame:
    """``(date, platform_id, product_adoption_category)``: the first of
    Established, Abandoned, Un-Established, Activated, Unactivated that holds."""
    label = (
        F.when(F.col("is_established") == 1, "Established")
        .when(F.col("is_abandoned") == 1, "Abandoned")
        .when(F.col("is_unestablished") == 1, "Un-Established")
        .when(F.col("is_activated") == 1, "Activated")
        .when(F.col("is_unactivated") == 1, "Unactivated")
    )
    return metrics.select("date", "platform_id", label.alias("product_adoption_category"))


def adoption_counts(categorized: DataFrame) -> DataFrame:
    """Distinct platforms per month end and adoption category."""
    return (
        categorized.where(F.col("date") == month_end("date"))
        .groupBy("date", "product_adoption_category")
        .agg(F.countDistinct("platform_id").alias("num_platforms"))
    )


def platform_activation_dates(metrics: DataFrame) -> DataFrame:
    """One row per platform: first grid day, first activated day and the delay."""
    return (
        metrics.where(F.col("platform_id").isNotNull())
        .groupBy("platform_id")
        .agg(
            F.min("date").alias("first_day"),
            F.min(F.when(F.col("is_activated") == 1, F.col("date"))).alias("activation_day"),
            F.max("is_new_platform_2018").cast("int").alias("is_new_platform_2018"),
        )
        .select(
            "platform_id",
            "first_day",
            "activation_day",
            F.datediff("activation_day", "first_day").cast("int").alias("days_to_activation"),
            "is_new_platform_2018",
        )
    )


def platform_first_seen(payouts: DataFrame, rules: LifecycleRules = DEFAULT_RULES) -> DataFrame:
    """First and last payout day, dated row count and new-platform flags."""
    day = utc_day("date")
    return (
        payouts.where(F.col("platform_id").isNotNull() & day.isNotNull())
        .groupBy("platform_id")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("rows"))
        .select(
            "platform_id",
            "first_day",
            "last_day",
            "rows",
            _flag(F.col("first_day") >= date_lit(rules.new_platform_cutoff)).alias("new_platform"),
            _flag(F.col("first_day") >= date_lit(rules.cohort_cutoff)).alias("is_new_platform_2018"),
        )
    )


def platform_rolling_exact_recipients(
    payouts: DataFrame, period: Period = DEFAULT_PERIOD, rules: LifecycleRules = DEFAULT_RULES
) -> DataFrame:
    """Exact distinct recipients per cell over the rolling window and to date.

    Spark has no distinct count over a sliding window, and holding recipient
    sets per platform does not scale.  Instead each (platform, recipient,
    active day) emits +1 on that day and -1 on the earlier of the
    recipient's next active day and the day the window passes it; a running
    sum of these changes over the grid is the exact count.  Recipients to
    date add +1 on each recipient's first day.  Changes before the period
    are folded into its first day, so earlier history still counts.
    """
    span = rules.window_preceding + 1
    day = utc_day("date")
    active = (
        payouts.where(F.col("platform_id").isNotNull() & F.col("recipient_id").isNotNull() & day.isNotNull())
        .select("platform_id", "recipient_id", day.alias("day"))
        .distinct()
    )
    pair = Window.partitionBy("platform_id", "recipient_id").orderBy("day")
    nxt = F.lead("day").over(pair)
    leave = F.least(F.coalesce(nxt, F.date_add("day", span)), F.date_add("day", span))
    is_first = F.row_number().over(pair) == 1
    events = active.select(
        "platform_id",
        F.array(
            F.struct(F.col("day").alias("at"), F.lit(1).alias("window"), is_first.cast("int").alias("to_date")),
            F.struct(leave.alias("at"), F.lit(-1).alias("window"), F.lit(0).alias("to_date")),
        ).alias("ev"),
    ).select("platform_id", F.explode("ev").alias("e"))
    start = date_lit(period.start)
    changes = (
        events.where(F.col("e.at") <= date_lit(period.end))
        .groupBy("platform_id", F.greatest(F.col("e.at"), start).alias("date"))
        .agg(F.sum("e.window").alias("d_window"), F.sum("e.to_date").alias("d_to_date"))
    )
    to_date = Window.partitionBy("platform_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = platform_cells(payouts, period).where(F.col("platform_id").isNotNull())
    return cells.join(changes, ["platform_id", "date"], "left").select(
        "date",
        "platform_id",
        F.sum(F.coalesce("d_window", F.lit(0))).over(to_date).cast("long").alias("distinct_recipients_last_28d"),
        F.sum(F.coalesce("d_to_date", F.lit(0))).over(to_date).cast("long").alias("distinct_recipients_to_date"),
    )


RETURN_FROM = ("Abandoned", "Un-Established")
RETURN_TO = ("Activated", "Established")


def reactivation_events(categorized: DataFrame) -> DataFrame:
    """``(date, platform_id, from_category, to_category)``: the days on which a
    platform labelled Abandoned or Un-Established the day before is labelled
    Activated or Established.  The previous label is taken over the
    platform's own grid days, at most one row per day, so the window holds
    one platform's year."""
    previous = F.lag("product_adoption_category").over(Window.partitionBy("platform_id").orderBy("date"))
    return (
        categorized.where(F.col("platform_id").isNotNull())
        .select("date", "platform_id", previous.alias("from_category"), F.col("product_adoption_category").alias("to_category"))
        .where(F.col("from_category").isin(*RETURN_FROM) & F.col("to_category").isin(*RETURN_TO))
    )


def reactivations_by_month(events: DataFrame) -> DataFrame:
    """Per month end: return events, platforms that returned, and the events
    by target category."""
    return events.groupBy(month_end("date").alias("date")).agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.countDistinct("platform_id").alias("platforms"),
        F.count(F.when(F.col("to_category") == "Activated", 1)).alias("to_activated"),
        F.count(F.when(F.col("to_category") == "Established", 1)).alias("to_established"),
    )
