"""Reproducible random numbers as column expressions.

``F.rand(seed)`` depends on how rows are split into partitions, so a rerun
on a resized cluster would draw differently.  A draw here is a hash of its
identity instead: the MD5 of ``seed|part|part|...``, whose first 13 hex
digits (52 bits) divided by 2^52 give a uniform number on [0, 1).  The same
identity always gives the same number, on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def hashed_uniform(seed: int, *parts: str | Column) -> Column:
    """Uniform [0, 1) number determined by ``seed`` and the given parts."""
    cols = [F.lit(str(seed))] + [F.col(p) if isinstance(p, str) else p for p in parts]
    key = F.concat_ws("|", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double") / F.lit(TWO_POW_52)
