"""Declared schemas of the input tables.

Reading with a declared schema keeps column types stable whatever the files
carry and lets Parquet skip footer inference on very wide folders.
"""

from pyspark.sql import types as T

PAYOUTS = T.StructType(
    [
        T.StructField("payout_id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("recipient_id", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INDUSTRIES = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

SCENARIO_DRAWS = T.StructType(
    [
        T.StructField("draw_id", T.LongType()),
        T.StructField("preset", T.StringType()),
        T.StructField("trial", T.LongType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("start_day", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("platform_number", T.LongType()),
        T.StructField("delay", T.IntegerType()),
        T.StructField("multiplier", T.DoubleType()),
    ]
)

HOLIDAY_CALENDAR = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("holiday", T.StringType()),
    ]
)

SCHEMAS = {
    "payouts": PAYOUTS,
    "industries": INDUSTRIES,
    "countries": COUNTRIES,
    "scenario_draws": SCENARIO_DRAWS,
    "holiday_calendar": HOLIDAY_CALENDAR,
}
