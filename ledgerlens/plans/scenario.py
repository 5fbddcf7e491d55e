"""Jobs of the scenario projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import scenario as SC
from ledgerlens.operators import series as S
from ledgerlens.plans.common import inputs, store, stored_days

DEFAULT_SEED = 42


def library(spark: SparkSession, base: str) -> DataFrame:
    """The stacked curve library, built once from the payouts and stored, so
    the draws, totals and breakdowns that join it read a plain table."""
    facts = stored_days(spark, base)
    stacked = SC.curve_library(
        {
            "education": S.education_curves(facts),
            "food_beverage": S.food_beverage_curves(facts),
            "hospitality": S.hospitality_curves(facts),
        }
    )
    return store(spark, base).replace(stacked, "scenario_curve_library")


def scenario_curve_library(spark: SparkSession, base: str) -> DataFrame:
    """The three preset curve libraries stacked into one resampling table."""
    return library(spark, base)


def scenario_entrant_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily amount of every active entrant of the stored draws."""
    return SC.entrant_series(inputs(spark, base).scenario_draws, library(spark, base))


def _totals(spark: SparkSession, base: str) -> DataFrame:
    return SC.daily_totals(inputs(spark, base).scenario_draws, library(spark, base))


def scenario_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per preset, trial and day: total projected entrant amount."""
    return _totals(spark, base)


def scenario_trial_medians(spark: SparkSession, base: str) -> DataFrame:
    """Median daily total of every trial of the stored draws."""
    return SC.trial_medians(_totals(spark, base))


def scenario_quartiles_from_draws(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles of trial medians per preset for the stored draws."""
    return SC.quartiles(SC.trial_medians(_totals(spark, base)))


def scenario_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Notched box plot numbers of trial medians per preset."""
    return SC.box_stats(SC.trial_medians(_totals(spark, base)))


def scenario_trial_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Daily contribution of every slot of each preset's last trial."""
    return SC.trial_breakdown(inputs(spark, base).scenario_draws, library(spark, base))


def scenario_draws_sample(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded entrant plans of all three presets."""
    lib = library(spark, base)
    plans = [SC.draw_plan(spark, lib, preset, seed) for preset in SC.PRESETS.values()]
    out = plans[0]
    for plan in plans[1:]:
        out = out.unionByName(plan)
    return out


def projection(spark: SparkSession, base: str, preset: SC.ScenarioPreset, seed: int, baseline: DataFrame | None) -> DataFrame:
    """Whole projection of one preset: draw, replay, total, median, quartiles."""
    lib = library(spark, base).where(F.col("preset") == preset.name)
    draws = SC.draw_plan(spark, lib, preset, seed)
    medians = SC.trial_medians(SC.daily_totals(draws, lib, baseline, preset.horizon))
    return SC.quartiles(medians).select("trials", "p25", "median", "p75")


def scenario_hospitality(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hospitality projection (no baseline): quartiles of trial medians."""
    return projection(spark, base, SC.HOSPITALITY, seed, None)
