"""Period filters on payout instants."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.dates import in_period, instant_in_period, utc_day


def test_instant_range_selects_the_same_rows_as_the_utc_day(spark):
    stamps = spark.createDataFrame(
        [("2017-12-31 23:59:59.999999",), ("2018-01-01 00:00:00",), ("2018-12-31 23:59:59.999999",), ("2019-01-01 00:00:00",), (None,)],
        "t string",
    ).select(F.to_timestamp("t").alias("date"))
    start, end = dt.date(2018, 1, 1), dt.date(2018, 12, 31)
    got = stamps.select(
        instant_in_period("date", start, end).alias("by_range"), in_period(utc_day("date"), start, end).alias("by_day")
    ).collect()
    assert [r.by_range for r in got] == [r.by_day for r in got] == [False, True, True, False, None]
