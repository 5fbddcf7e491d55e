"""Dense numbering of distinct keys without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task.  Here keys are split into ranges of similar size, whose bounds come from
a sample: a key's number is its position in its range plus the number of keys in
all ranges before.  Numbering runs two small jobs first, for the sample and for
the number of keys in each range.  The result depends neither on the bounds nor
on how rows happen to be partitioned.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sampled keys per range; more of them make the ranges more even.
SAMPLED = 20


def range_bounds(keys: DataFrame, key: str, ranges: int) -> list[str]:
    """Up to ``ranges - 1`` values that split the distinct keys evenly, in ascending order.

    The sample is the ``SAMPLED * ranges`` keys with the smallest hashes, so it
    doesn't change between runs and its size doesn't grow with the keys.
    """
    sample = keys.select(key).orderBy(F.xxhash64(key), key).limit(SAMPLED * ranges).collect()
    return sorted(row[0] for row in sample)[SAMPLED::SAMPLED]


def number_keys(keys: DataFrame, key: str, out: str, ranges: int = 200) -> DataFrame:
    """Number the distinct non-NULL values of the text column ``key`` 1..K in ascending order.

    ``keys`` must hold each value once.  Returns ``(key, out)``.
    """
    named = keys.where(F.col(key).isNotNull()).select(key)
    bounds = F.lit(range_bounds(named, key, ranges)).cast("array<string>")
    ranged = named.withColumn("_range", F.size(F.filter(bounds, lambda bound: bound <= F.col(key))))
    # One count per range, so at most ``ranges`` rows come back.
    sizes = dict(map(tuple, ranged.groupBy("_range").count().collect()))
    offsets = list(accumulate((sizes.get(i, 0) for i in range(ranges)), initial=0))
    position = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return ranged.select(key, (position + F.get(F.lit(offsets).cast("array<bigint>"), F.col("_range"))).cast("long").alias(out))
