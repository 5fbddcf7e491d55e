"""How many different recipients were paid in any period, from one small summary a day.

Distinct counts can't be added up over days, but HyperLogLog sketches can be
merged. One pass over the payouts leaves a sketch of at most 4 KB per day and
group; any period is then answered from these, however many payouts it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_end, month_start, utc_day

# Base-2 logarithm of a sketch's registers: a standard error of about 1.6%.
SKETCH_BITS = 12
PERIOD_DAYS = (7, 28, 90, 365)


def recipient_days(payouts: DataFrame, industries: DataFrame, countries: DataFrame) -> DataFrame:
    """``(scope, scope_value, day, recipients)``: a sketch of each day's recipients.

    The scopes are ``all``, ``country`` (of the recipient) and ``industry`` (of
    the platform). Merchants without a row count under the value NULL, those with
    several rows under each of their values.
    """
    dated = payouts.select("platform_id", "recipient_id", utc_day("date").alias("day")).where("day IS NOT NULL AND recipient_id IS NOT NULL")
    sketch = F.hll_sketch_agg("recipient_id", SKETCH_BITS).alias("recipients")

    recipient_country = countries.select(F.col("merchant_id").alias("recipient_id"), "country").distinct()
    by_country = (
        dated.select("recipient_id", "day")
        .distinct()
        .join(recipient_country, "recipient_id", "left")
        .groupingSets([["day", "country"], ["day"]], "day", "country")
        .agg(F.grouping("country").alias("total"), sketch)
        .select(F.when(F.col("total") == 1, "all").otherwise("country").alias("scope"), F.col("country").alias("scope_value"), "day", "recipients")
    )
    # A platform's payouts become one sketch a day before the join, so a hot platform joins as few rows.
    platform_industry = industries.select(F.col("merchant_id").alias("platform_id"), "industry").distinct()
    by_industry = (
        dated.groupBy("platform_id", "day")
        .agg(sketch)
        .join(platform_industry, "platform_id", "left")
        .groupBy(F.lit("industry").alias("scope"), F.col("industry").alias("scope_value"), "day")
        .agg(F.hll_union_agg("recipients").alias("recipients"))
    )
    return by_country.unionByName(by_industry)


def month_end_periods(summaries: DataFrame, lengths: tuple[int, ...] = PERIOD_DAYS) -> DataFrame:
    """``(period_end, days)`` for each length and month end that the summaries reach."""
    months = F.sequence(month_start(F.min("day")), month_start(F.max("day")), F.expr("INTERVAL 1 MONTH"))
    return (
        summaries.agg(months.alias("months"))
        .select(F.explode("months").alias("month"))
        .select(month_end("month").alias("period_end"), F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    )


def recipients_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated different recipients of each scope in each of ``periods``.

    ``periods`` holds ``(period_end, days)``: that many days, the last one
    included. A scope value without payouts in a period has no row for it.
    """
    first = F.date_sub("period_end", F.col("days") - 1)
    covered = periods.select("period_end", "days").distinct().withColumn("day", F.explode(F.sequence(first, "period_end")))
    return (
        summaries.join(covered, "day")
        .groupBy("scope", "scope_value", "period_end", "days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("recipients")).alias("approx_recipients"))
    )
