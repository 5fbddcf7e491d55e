"""Shared wiring of the jobs: inputs, the table store, the enriched facts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_RULES, LifecycleRules
from ledgerlens.operators.enrich import enrich_payouts
from ledgerlens.operators.platform_days import country_days, industry_days, platform_days
from ledgerlens.session import warehouse_root
from ledgerlens.sources.tables import InputTables, TableStore


def inputs(spark: SparkSession, base: str) -> InputTables:
    return InputTables(spark, base)


def dataset_tag(base: str) -> str:
    """Folder-safe name of a dataset folder, unique per full path."""
    clean = base.rstrip("/")
    leaf = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "data"
    return f"{leaf}-{hashlib.sha1(clean.encode()).hexdigest()[:8]}"


def store(spark: SparkSession, base: str) -> TableStore:
    """Table store of the derived tables of one dataset folder, which SQL reads
    as ``ledgerlens_<dataset>.<table>``."""
    tag = dataset_tag(base)
    return TableStore(spark, f"{warehouse_root(spark)}/{tag}", "ledgerlens_" + re.sub(r"\W", "_", tag).lower())


def enriched(spark: SparkSession, base: str, rules: LifecycleRules = DEFAULT_RULES, payouts: DataFrame | None = None) -> DataFrame:
    t = inputs(spark, base)
    return enrich_payouts(t.payouts if payouts is None else payouts, t.industries, t.countries, rules)


def stored_days(spark: SparkSession, base: str) -> DataFrame:
    """The payouts summed by platform and day, read once, stored and read back."""
    t = inputs(spark, base)
    return store(spark, base).replace(platform_days(t.payouts, t.industries, t.countries), "platform_days")


def stored_country_days(spark: SparkSession, base: str) -> DataFrame:
    """The payouts summed by recipient country and day, read once, stored and read back."""
    t = inputs(spark, base)
    return store(spark, base).replace(country_days(t.payouts, t.industries, t.countries), "country_days")


def stored_industry_days(spark: SparkSession, base: str) -> DataFrame:
    """The payouts summed by platform industry and day, without counting recipients, stored and read back."""
    t = inputs(spark, base)
    return store(spark, base).replace(industry_days(t.payouts, t.industries, t.countries), "industry_days")
