"""Jobs of the per-key forecasts, the holiday calendar and the scenario
projections that add a forecast baseline."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_PERIOD
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import scenario as SC
from ledgerlens.operators import series as S
from ledgerlens.plans.common import enriched, inputs, store, stored_country_days, stored_industry_days
from ledgerlens.plans.scenario import DEFAULT_SEED, projection

COUNTRY_HORIZON = 7
COUNTRY_LEVEL = 0.8
INDUSTRY_HORIZON = 365
INDUSTRY_LEVEL = 0.9
BACKTEST_DAYS = 28
# Delays of late entrants that the sensitivity report compares, in days.
SENSITIVITY_DELAYS = (0, 45, 90)

COUNTRY_VOLUME_OUTLOOK = """
SELECT recipient_country, CAST(ceil(h / 7) AS INT) AS week, min(date) AS first_day, sum(forecast) AS expected_amount
FROM forecast(TABLE(SELECT * FROM {models}) PARTITION BY (recipient_country), 28, 0.8)
GROUP BY ALL
"""

# Stored models are named by table; their first column is the key of the series.
STORED_FORECAST = """
SELECT '{model}' AS model, {key} AS series_key, timestamp_micros(unix_date(date) * 86400000000) AS forecast_timestamp,
       forecast AS forecast_value, lower AS confidence_interval_lower_bound, upper AS confidence_interval_upper_bound
FROM forecast(TABLE({table}) PARTITION BY ({key}), {horizon}, {level})
"""


def _holidays(spark: SparkSession, base: str) -> DataFrame:
    return FC.holiday_days(inputs(spark, base).holiday_calendar, "US")


def _country_series(spark: SparkSession, base: str) -> DataFrame:
    return S.country_daily_series(stored_country_days(spark, base))


def _industry_series(spark: SparkSession, base: str) -> DataFrame:
    return S.industry_daily_series(stored_industry_days(spark, base))


def forecast_input_cleaned(spark: SparkSession, base: str) -> DataFrame:
    """The country and industry series with their spikes and dips flagged, and
    the amounts that the forecast models are fitted on instead."""
    country = _country_series(spark, base).withColumnRenamed("recipient_country", "series_key")
    industry = _industry_series(spark, base).withColumnRenamed("platform_industry", "series_key")
    both = country.withColumn("series", F.lit("country")).unionByName(industry.withColumn("series", F.lit("industry")))
    return FC.clean_series(both, ["series", "series_key"], _holidays(spark, base))


def country_forecast_models(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store one model per recipient country."""
    models = FC.fit_models(_country_series(spark, base), "recipient_country", _holidays(spark, base), horizon=COUNTRY_HORIZON)
    return store(spark, base).replace(models, "country_forecast_models")


def industry_forecast_models(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store one model per platform industry."""
    models = FC.fit_models(_industry_series(spark, base), "platform_industry", _holidays(spark, base), horizon=INDUSTRY_HORIZON)
    return store(spark, base).replace(models, "industry_forecast_models")


def country_forecast_7d(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day forecast in dollars with 80% bounds after the country
    history, one continuous table sorted by country and date; stored."""
    tables = store(spark, base)
    series = tables.replace(_country_series(spark, base), "country_daily_series")
    models = tables.replace(
        FC.fit_models(series, "recipient_country", _holidays(spark, base), horizon=COUNTRY_HORIZON), "country_forecast_models"
    )
    predicted = FC.forecast(models, "recipient_country", _holidays(spark, base), COUNTRY_HORIZON, COUNTRY_LEVEL)
    history = series.select(
        "date",
        "recipient_country",
        (F.col("daily_amount") / 100.0).alias("daily_amount"),
        F.lit(None).cast("double").alias("ci_80_lower"),
        F.lit(None).cast("double").alias("ci_80_upper"),
    )
    future = predicted.select(
        "date",
        "recipient_country",
        (F.col("forecast") / 100.0).alias("daily_amount"),
        (F.col("lower") / 100.0).alias("ci_80_lower"),
        (F.col("upper") / 100.0).alias("ci_80_upper"),
    )
    table = tables.replace(history.unionByName(future), "country_forecast_7d")
    return table.orderBy("recipient_country", "date")


def industry_forecast_365d(spark: SparkSession, base: str) -> DataFrame:
    """Daily forecast in cents of every platform industry for the next year,
    numbered 1..365; stored."""
    tables = store(spark, base)
    models = tables.replace(
        FC.fit_models(_industry_series(spark, base), "platform_industry", _holidays(spark, base), horizon=INDUSTRY_HORIZON),
        "industry_forecast_models",
    )
    predicted = FC.forecast(models, "platform_industry", _holidays(spark, base), INDUSTRY_HORIZON, INDUSTRY_LEVEL)
    table = predicted.select(
        F.col("h").cast("long").alias("day_of_year"), "platform_industry", F.col("forecast").alias("daily_amount")
    )
    return tables.replace(table, "industry_forecast_365d").orderBy("platform_industry", "day_of_year")


def country_volume_outlook(spark: SparkSession, base: str) -> DataFrame:
    """Expected payout volume of the next four weeks per recipient country, in
    cents and by week, asked of country models for 28 days in SQL."""
    holidays = _holidays(spark, base)
    FC.register_forecast(holidays)
    models = FC.fit_models(_country_series(spark, base), "recipient_country", holidays, horizon=28)
    return spark.sql(COUNTRY_VOLUME_OUTLOOK, models=store(spark, base).replace(models, "country_outlook_models"))


def forecast_in_sql(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts in cents that two SQL statements ask of the stored country and
    industry models, which are brought up to date first."""
    country_forecast_models(spark, base)
    industry_forecast_models(spark, base)
    FC.register_forecast(_holidays(spark, base))
    tables = store(spark, base)
    asked = [
        ("country", "recipient_country", COUNTRY_HORIZON, COUNTRY_LEVEL),
        ("industry", "platform_industry", INDUSTRY_HORIZON, INDUSTRY_LEVEL),
    ]
    found = [
        spark.sql(STORED_FORECAST.format(model=model, key=key, table=tables.sql_name(f"{model}_forecast_models"), horizon=days, level=level))
        for model, key, days, level in asked
    ]
    return reduce(DataFrame.unionByName, found)


def seasonal_mean_forecast_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Weekday-mean seven-day forecast per country with normal 80% bounds."""
    start = DEFAULT_PERIOD.end + dt.timedelta(days=1)
    fc = FC.seasonal_mean_forecast(_country_series(spark, base), "recipient_country", start, COUNTRY_HORIZON, COUNTRY_LEVEL)
    return fc.select(
        "date",
        "recipient_country",
        (F.col("forecast") / 100.0).alias("daily_amount"),
        (F.col("lower") / 100.0).alias("ci_80_lower"),
        (F.col("upper") / 100.0).alias("ci_80_upper"),
    )


def forecast_backtest_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Forecast the last 28 days of the period from the earlier days and
    report error and interval coverage per country."""
    cutoff = DEFAULT_PERIOD.end - dt.timedelta(days=BACKTEST_DAYS)
    return FC.backtest(
        _country_series(spark, base), "recipient_country", _holidays(spark, base), cutoff, BACKTEST_DAYS, COUNTRY_LEVEL
    )


def forecast_backtest_by_industry(spark: SparkSession, base: str) -> DataFrame:
    """Forecast the last 28 days of the period per platform industry from the
    earlier days, at the industry forecasts' 90% level, and report error and
    interval coverage."""
    cutoff = DEFAULT_PERIOD.end - dt.timedelta(days=BACKTEST_DAYS)
    return FC.backtest(
        _industry_series(spark, base), "platform_industry", _holidays(spark, base), cutoff, BACKTEST_DAYS, INDUSTRY_LEVEL
    )


def holiday_calendar_us(spark: SparkSession, base: str) -> DataFrame:
    """Daily US holiday flags and names for the period and the year after."""
    end = dt.date(DEFAULT_PERIOD.end.year + 1, 12, 31)
    return FC.holiday_calendar_daily(inputs(spark, base).holiday_calendar, DEFAULT_PERIOD.start, end, "US")


def holiday_effect_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily amount on US holidays against other days, per country."""
    calendar = FC.holiday_calendar_daily(
        inputs(spark, base).holiday_calendar, DEFAULT_PERIOD.start, DEFAULT_PERIOD.end, "US"
    )
    return FC.holiday_effect(_country_series(spark, base), "recipient_country", calendar)


def _preset_industries(spark: SparkSession) -> DataFrame:
    presets = [(p.name, p.baseline_industry) for p in SC.PRESETS.values() if p.baseline_industry]
    return spark.createDataFrame(presets, "preset string, platform_industry string")


def _baseline(spark: SparkSession, base: str) -> DataFrame:
    presets = [(p.name, p.baseline_industry) for p in SC.PRESETS.values() if p.baseline_industry]
    mapping = _preset_industries(spark)
    # Only the presets' own industries are fitted; the filter is applied to
    # the series, before the grouped model fit, so no other model is built.
    series = _industry_series(spark, base).where(F.col("platform_industry").isin(sorted({i for _, i in presets})))
    models = FC.fit_models(series, "platform_industry", _holidays(spark, base))
    predicted = FC.forecast(models, "platform_industry", _holidays(spark, base), INDUSTRY_HORIZON, INDUSTRY_LEVEL)
    return predicted.join(mapping, "platform_industry", "inner").select(
        "preset", F.col("h").cast("long").alias("day_of_year"), F.col("forecast").alias("daily_amount")
    )


def scenario_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Next-year forecast of each preset's own industry, in cents."""
    return _baseline(spark, base)


def scenario_education(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Education projection with its forecast baseline: quartiles of trial medians."""
    baseline = _baseline(spark, base).where(F.col("preset") == SC.EDUCATION.name)
    return projection(spark, base, SC.EDUCATION, seed, baseline)


def scenario_food_beverage(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Food & Beverage projection with its forecast baseline: quartiles of trial medians."""
    baseline = _baseline(spark, base).where(F.col("preset") == SC.FOOD_BEVERAGE.name)
    return projection(spark, base, SC.FOOD_BEVERAGE, seed, baseline)


def _stored_projection_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Refresh the curve tables and the industry forecast, then read the curve
    library and the baselines from them by name."""
    tables = store(spark, base)
    facts = tables.replace(enriched(spark, base), "payouts_enriched")
    tables.write(S.education_curves(facts), "education_curves")
    tables.write(S.food_beverage_curves(facts), "food_beverage_curves")
    tables.write(S.hospitality_curves(facts), "hospitality_curves")
    tables.write(S.industry_daily_series(facts), "industry_daily_series")
    holidays = _holidays(spark, base)
    models = tables.replace(
        FC.fit_models(tables.read("industry_daily_series"), "platform_industry", holidays, horizon=INDUSTRY_HORIZON),
        "industry_forecast_models",
    )
    predicted = FC.forecast(models, "platform_industry", holidays, INDUSTRY_HORIZON, INDUSTRY_LEVEL)
    tables.write(
        predicted.select(F.col("h").cast("long").alias("day_of_year"), "platform_industry", F.col("forecast").alias("daily_amount")),
        "industry_forecast_365d",
    )
    library = SC.curve_library({preset: spark.table(tables.sql_name(f"{preset}_curves")) for preset in SC.PRESETS})
    forecasts = spark.table(tables.sql_name("industry_forecast_365d"))
    baseline = forecasts.join(F.broadcast(_preset_industries(spark)), "platform_industry").select("preset", "day_of_year", "daily_amount")
    return library, baseline


def projection_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Box plot numbers of all whole projections over the stored draws, baseline
    included; every trial's median is stored."""
    library, baseline = _stored_projection_tables(spark, base)
    totals = SC.daily_totals(inputs(spark, base).scenario_draws, library, baseline)
    medians = store(spark, base).replace(SC.trial_medians(totals), "projection_trial_medians")
    trials = medians.groupBy("preset").agg(F.count(F.lit(1)).alias("trials"))
    stats = SC.box_stats(medians)
    return trials.join(stats, "preset").select("preset", "trials", *stats.columns[1:])


def scenario_sensitivity(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Quartiles of each whole projection under other active chances and delays,
    and how far they move its median from that of the preset's own assumptions."""
    library, baseline = _stored_projection_tables(spark, base)
    presets = list(SC.PRESETS.values())
    chances = sorted({round(100 * p.active_chance) for p in presets})
    plans = [SC.slot_entrants(spark, library, p, seed) for p in presets]
    medians = SC.sensitivity_medians(reduce(DataFrame.unionByName, plans), library, baseline, chances, SENSITIVITY_DELAYS)
    own = reduce(
        Column.__or__,
        [
            (F.col("preset") == p.name) & (F.col("active_percent") == round(100 * p.active_chance)) & (F.col("delay_days") == p.delay_days)
            for p in presets
        ],
    )
    q = F.percentile("median_daily_amount", [0.25, 0.5, 0.75])
    return (
        medians.groupBy("preset", "active_percent", "delay_days")
        .agg(F.count(F.lit(1)).alias("trials"), q.alias("_q"))
        .select(
            "preset", "active_percent", "delay_days", "trials",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75"),
        )
        .withColumn("median_change", F.col("median") - F.max(F.when(own, F.col("median"))).over(Window.partitionBy("preset")))
    )
