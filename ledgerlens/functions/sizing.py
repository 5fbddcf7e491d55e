"""Broadcasting only tables that are measured to be small.

Catalyst estimates the size of a derived table (an aggregate, or a join of
two dimensions) from its inputs, and those estimates are often far too large,
so such a table is joined by shuffling the big side first.  Adaptive
execution may switch to a broadcast afterwards, but only once the big side
has already been shuffled.  Here the small side is measured with one
aggregate job (exact value bytes plus the fixed row layout) and hinted for
broadcast only when the measurement is within the session's broadcast
threshold; otherwise the join is left to the shuffle strategy, with adaptive
skew splitting behind it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}

_FIXED = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def parse_bytes(text: str) -> int:
    """Bytes of a Spark size setting such as ``10485760b``, ``10m`` or ``-1``."""
    match = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", str(text))
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"not a size: {text!r}")
    return int(match.group(1)) * _UNITS[match.group(2).lower()]


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; 0 or less disables broadcasts."""
    return parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b"))


def _value_bytes(field: T.StructField):
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _FIXED):
        return F.lit(0)
    if isinstance(field.dataType, T.DecimalType):
        return F.lit(16 if field.dataType.precision > 18 else 0)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        # Variable-length values are stored word-aligned after the fixed part.
        return F.coalesce(F.octet_length(col) + 8, F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(col)) + 8, F.lit(0))


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` as rows in memory: per row a null bitmap and one 8-byte
    slot per column, plus the bytes of every variable-length value."""
    fields = df.schema.fields
    per_row = 8 * ((len(fields) + 63) // 64) + 8 * len(fields)
    variable = [_value_bytes(f) for f in fields]
    total = F.lit(0).cast("long")
    for part in variable:
        total = total + part.cast("long")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(total), F.lit(0)).alias("v")).first()
    return int(row["n"]) * per_row + int(row["v"])


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` hinted for broadcast when it measures within ``limit`` bytes
    (default: the session threshold); else ``df`` unchanged, to be shuffled."""
    if df.isStreaming:
        return df
    limit = broadcast_limit(df.sparkSession) if limit is None else limit
    if limit <= 0:
        return df
    return F.broadcast(df) if measured_bytes(df) <= limit else df
