"""One clean row per merchant, from dimension tables with repeats and spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\r\n"


def _trimmed(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(_WHITE_SPACE))


def _resolved_label(dimension: DataFrame, label: str) -> DataFrame:
    """``(merchant_id, <label>, conflict)``: the label on most rows of each merchant.

    Labels that differ only in case or outer white space are counted together
    and written in their most frequent spelling; ties go to the smallest text.
    A merchant without any label gets NULL.
    """
    rows = dimension.where(F.col("merchant_id").isNotNull()).select(
        F.lower(_trimmed("merchant_id")).alias("merchant_id"),
        F.nullif(_trimmed(label), F.lit("")).alias("_spelling"),
    ).withColumn("_label", F.lower("_spelling"))
    spellings = (
        rows.where(F.col("_label").isNotNull())
        .groupBy("_label", "_spelling")
        .count()
        .groupBy("_label")
        .agg(F.min(F.struct(-F.col("count"), "_spelling")).getField("_spelling").alias(label))
    )
    chosen = (
        rows.groupBy("merchant_id", "_label")
        .count()
        .groupBy("merchant_id")
        .agg(
            F.min(F.when(F.col("_label").isNotNull(), F.struct(-F.col("count"), "_label"))).getField("_label").alias("_label"),
            (F.count("_label") > 1).alias("conflict"),
        )
    )
    return chosen.join(spellings, "_label", "left").select("merchant_id", label, "conflict")


def resolve_merchants(industries: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per merchant with a single industry and country.

    Ids are compared without case and outer white space. ``has_conflict`` marks
    merchants whose rows name several industries or several countries. Rows
    without an id are left out.
    """
    industry = _resolved_label(industries, "industry").withColumnRenamed("conflict", "_industries")
    country = _resolved_label(countries, "country").withColumnRenamed("conflict", "_countries")
    return industry.join(country, "merchant_id", "full_outer").select(
        "merchant_id",
        "industry",
        "country",
        (F.coalesce("_industries", F.lit(False)) | F.coalesce("_countries", F.lit(False))).alias("has_conflict"),
    )
