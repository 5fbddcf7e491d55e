"""Per-key daily forecasting as Spark jobs.

``fit_models`` groups a long-form series by key and fits one model per key
in a grouped pandas function (each group is one key's daily history, a few
hundred rows).  The result is a model table with one row of parameters per
key, which can be stored and read back.  ``forecast`` expands each model row
into its future days, flags holidays with a join, and evaluates the models,
again one group per key.  Holiday dates are applied to every key.
``register_forecast`` offers the same to SQL as a table function.

The numerical work is in :mod:`ledgerlens.functions.arima`; it is shipped to
the Python workers by value, so workers need not have the package installed.
"""

from __future__ import annotations

import datetime as dt
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from ledgerlens.functions import arima, spikes
from ledgerlens.functions.dates import date_lit, day_sequence

MODEL_SCHEMA = (
    "series_key string, method string, spec string, n_obs long, last_date date, d int, "
    "weekday_effects array<double>, holiday_effect double, ar array<double>, ma array<double>, "
    "error_sizes array<double>, z_tail array<double>, eps_tail array<double>, last_level double, scale double"
)
FORECAST_SCHEMA = "series_key string, date date, h int, forecast double, lower double, upper double"
_MODEL_FIELDS = [
    "method", "spec", "n_obs", "d", "weekday_effects", "holiday_effect", "ar", "ma",
    "error_sizes", "z_tail", "eps_tail", "last_level", "scale",
]

cloudpickle.register_pickle_by_value(arima)
cloudpickle.register_pickle_by_value(spikes)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def holiday_days(calendar: DataFrame, region: str = "US") -> DataFrame:
    """Distinct holiday dates of one region, as ``day``."""
    return calendar.where(F.col("region") == region).select("day").distinct()


def _flag_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    # The calendar holds a few labelled days per year; the distinct dates of
    # the years it covers are a small, fixed-size broadcast.
    days = F.broadcast(holidays.select(F.col("day").alias("_hday")))
    return df.join(days, F.col("date") == F.col("_hday"), "left").withColumn(
        "is_holiday", F.col("_hday").isNotNull().cast("int")
    ).drop("_hday")


def _weekday(dates: pd.Series) -> np.ndarray:
    return pd.to_datetime(dates).dt.weekday.to_numpy()


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    weekday, holiday = _weekday(pdf["date"]), pdf["is_holiday"].to_numpy()
    values = pdf["value"].to_numpy(dtype=float)
    _, cleaned = spikes.clean(values, weekday, holiday)
    model = arima.fit(cleaned, weekday, holiday, values - cleaned)
    row = {"series_key": pdf["series_key"].iloc[0], "last_date": pd.to_datetime(pdf["date"]).max().date()}
    row.update({name: getattr(model, name) for name in _MODEL_FIELDS})
    return pd.DataFrame([row])


def fit_models(series: DataFrame, key: str, holidays: DataFrame, value: str = "daily_amount", horizon: int | None = None) -> DataFrame:
    """One model row per distinct ``key`` (NULL included) of a daily series,
    fitted after spikes and dips are replaced.  ``horizon`` is the number of
    days that SQL may ask of the models; NULL sets no limit."""
    prepared = _flag_holidays(
        series.select(F.col(key).alias("series_key"), "date", F.col(value).cast("double").alias("value")), holidays
    )
    models = prepared.groupBy("series_key").applyInPandas(_fit_group, MODEL_SCHEMA)
    return models.withColumnRenamed("series_key", key).withColumn("horizon", F.lit(horizon).cast("int"))


def _clean_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    spike, cleaned = spikes.clean(pdf["daily_amount"].to_numpy(dtype=float), _weekday(pdf["date"]), pdf["is_holiday"].to_numpy())
    return pdf.drop(columns="is_holiday").assign(is_spike=spike.astype("int32"), cleaned_amount=cleaned)


def clean_series(series: DataFrame, keys: list[str], holidays: DataFrame) -> DataFrame:
    """Flag the spikes and dips of daily series (``*keys, date, daily_amount``)
    and add the amounts that the forecast models are fitted on."""
    rows = series.select(*keys, "date", "daily_amount")
    schema = T.StructType(rows.schema.fields + [T.StructField("is_spike", T.IntegerType()), T.StructField("cleaned_amount", T.DoubleType())])
    return _flag_holidays(rows, holidays).groupBy(*keys).applyInPandas(_clean_group, schema)


def _predictor(level: float):
    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("h")
        first = pdf.iloc[0]
        model = arima.Model(**{name: _plain(first[name]) for name in _MODEL_FIELDS})
        point, lower, upper = arima.forecast(model, _weekday(pdf["date"]), pdf["is_holiday"].to_numpy(), level)
        return pd.DataFrame(
            {
                "series_key": pdf["series_key"].to_numpy(),
                "date": pdf["date"].to_numpy(),
                "h": pdf["h"].to_numpy(),
                "forecast": point,
                "lower": lower,
                "upper": upper,
            }
        )

    return predict


def _plain(value):
    if isinstance(value, np.ndarray):
        return value.tolist()
    if isinstance(value, np.generic):
        return value.item()
    return value


def forecast(models: DataFrame, key: str, holidays: DataFrame, horizon: int, level: float) -> DataFrame:
    """``(key, date, h, forecast, lower, upper)`` for the ``horizon`` days after
    each model's last day, with ``level`` prediction bounds, all >= 0."""
    future = models.withColumnRenamed(key, "series_key").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ).withColumn("date", F.date_add("last_date", F.col("h")))
    return (
        _flag_holidays(future, holidays)
        .groupBy("series_key")
        .applyInPandas(_predictor(level), FORECAST_SCHEMA)
        .withColumnRenamed("series_key", key)
    )


def register_forecast(holidays: DataFrame, name: str = "forecast") -> None:
    """Make forecasts available to SQL over a table of models whose first column is the key::

        SELECT * FROM forecast(TABLE(models) PARTITION BY (country), 7, 0.8)

    The arguments are the model table, the number of days and the level of the
    bounds; the rows are those of :func:`forecast`, sorted or not.  More days than
    the models' ``horizon`` are an error.  The holiday
    dates (at most one row per calendar day) travel with the function.
    """
    known = {row["day"] for row in holidays.select("day").distinct().collect()}
    values = T.StructType.fromDDL(FORECAST_SCHEMA).fields[1:]

    class Forecast:
        @staticmethod
        def analyze(models: AnalyzeArgument, horizon: AnalyzeArgument, level: AnalyzeArgument) -> AnalyzeResult:
            key = models.dataType.fields[0]
            return AnalyzeResult(T.StructType([T.StructField(key.name, key.dataType), *values]))

        def eval(self, models: Row, horizon: int, level: float):
            if models["horizon"] is not None and horizon > models["horizon"]:
                raise ValueError(f"these models forecast at most {models['horizon']} days, not {horizon}")
            model = arima.Model(**{name: models[name] for name in _MODEL_FIELDS})
            days = [models["last_date"] + dt.timedelta(days=h) for h in range(1, horizon + 1)]
            flags = np.array([int(day in known) for day in days])
            found = arima.forecast(model, np.array([day.weekday() for day in days]), flags, float(level))
            for h, (day, *amounts) in enumerate(zip(days, *found, strict=True), 1):
                yield models[0], day, h, *map(float, amounts)

    holidays.sparkSession.udtf.register(name, F.udtf(Forecast))


def seasonal_mean_forecast(series: DataFrame, key: str, start: dt.date, horizon: int, level: float) -> DataFrame:
    """Weekday-mean forecast with normal bounds: for each key and weekday,
    ``m`` and ``s`` are the mean and sample standard deviation of the
    history on that weekday; the forecast is ``max(m, 0)`` and the bounds
    ``max(m -/+ z s, 0)``, in the series' units."""
    z = NormalDist().inv_cdf(0.5 + level / 2.0)
    stats = series.groupBy(F.col(key).alias("_key"), F.dayofweek("date").alias("_swd")).agg(
        F.avg("daily_amount").alias("_m"), F.stddev_samp("daily_amount").alias("_s")
    )
    keys = series.select(key).distinct()
    future = keys.select(key, F.explode(day_sequence(start, start + dt.timedelta(days=horizon - 1))).alias("date"))
    joined = future.join(
        stats, [F.col(key).eqNullSafe(F.col("_key")), F.dayofweek("date") == F.col("_swd")], "left"
    )
    return joined.select(
        key,
        "date",
        F.greatest(F.col("_m"), F.lit(0.0)).alias("forecast"),
        F.greatest(F.col("_m") - z * F.col("_s"), F.lit(0.0)).alias("lower"),
        F.greatest(F.col("_m") + z * F.col("_s"), F.lit(0.0)).alias("upper"),
    )


def holiday_calendar_daily(calendar: DataFrame, start: dt.date, end: dt.date, region: str = "US") -> DataFrame:
    """One row per day: whether it is a holiday of ``region`` and the sorted
    distinct holiday names (empty when none)."""
    names = (
        calendar.where((F.col("region") == region) & F.col("day").between(date_lit(start), date_lit(end)))
        .groupBy(F.col("day").alias("date"))
        .agg(F.array_sort(F.collect_set("holiday")).alias("_names"))
    )
    days = calendar.sparkSession.range(1).select(F.explode(day_sequence(start, end)).alias("date"))
    return days.join(names, "date", "left").select(
        "date",
        F.col("_names").isNotNull().cast("int").alias("is_holiday"),
        F.coalesce(F.col("_names"), F.array().cast("array<string>")).alias("holiday_names"),
    )


def holiday_effect(series: DataFrame, key: str, calendar_daily: DataFrame) -> DataFrame:
    """Mean daily amount on holidays against other days, per key."""
    flags = calendar_daily.select("date", "is_holiday")
    joined = series.join(F.broadcast(flags), "date", "left")
    hol = F.col("is_holiday") == 1
    return joined.groupBy(key).agg(
        F.count(F.when(hol, 1)).alias("holiday_days"),
        F.avg(F.when(hol, F.col("daily_amount"))).cast("double").alias("holiday_mean"),
        F.avg(F.when(~hol | F.col("is_holiday").isNull(), F.col("daily_amount"))).cast("double").alias("other_mean"),
    ).withColumn("ratio", F.try_divide(F.col("holiday_mean"), F.col("other_mean")))


def backtest(series: DataFrame, key: str, holidays: DataFrame, cutoff: dt.date, horizon: int, level: float) -> DataFrame:
    """Fit on days up to ``cutoff``, forecast the next ``horizon`` days and
    score them against the held-out actuals per key.  The share of actuals
    inside the interval is named after the level (``coverage_80`` at 0.8)."""
    train = series.where(F.col("date") <= date_lit(cutoff))
    held = series.where(
        (F.col("date") > date_lit(cutoff)) & (F.col("date") <= F.date_add(date_lit(cutoff), horizon))
    )
    predicted = forecast(fit_models(train, key, holidays), key, holidays, horizon, level)
    joined = predicted.join(
        held.select(F.col(key).alias("_k"), F.col("date").alias("_d"), "daily_amount"),
        [predicted[key].eqNullSafe(F.col("_k")), predicted["date"] == F.col("_d")],
        "inner",
    )
    actual = F.col("daily_amount").cast("double")
    inside = (actual >= F.col("lower") - 1e-9) & (actual <= F.col("upper") + 1e-9)
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("daily_amount").cast("long").alias("actual_total"),
        F.sum("forecast").cast("double").alias("forecast_total"),
        F.avg(F.abs(F.col("forecast") - actual)).cast("double").alias("mae"),
        F.avg(inside.cast("double")).cast("double").alias(f"coverage_{round(level * 100)}"),
    )

