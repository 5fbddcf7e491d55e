"""Storage of intermediates and column expressions shared by the text operators."""

from __future__ import annotations

import re
import string
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor and the driver can reach, named by ``spark.checkpoint.dir``.

    Only where neither the session nor the context names one (a local
    session) is a temporary folder taken.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path is None and not re.fullmatch(r"local(\[[^]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        context.setCheckpointDir(path or tempfile.mkdtemp(prefix="text-"))
    return context.getCheckpointDir()


def store(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later branches read the stored files instead of computing ``df`` again,
    and a lost executor costs a reread.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
