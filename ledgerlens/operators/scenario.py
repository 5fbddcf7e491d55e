"""Scenario projection by resampling historical platform curves.

A scenario asks how much daily volume a stream of new platforms would add
over a year.  Each trial opens a fixed schedule of entry slots; an active
slot replays a randomly chosen historical curve, scaled by a random
multiplier and shifted to start the day after its slot day plus an optional
delay.  Trials are summarised by the median of their daily totals, and the
distribution of trial medians by its quartiles.

All trials run as one Spark plan: a table of draws (one row per preset,
trial and slot) is joined to the curve library and aggregated by trial and
day.  Nothing loops on the driver, and the work grows with the number of
draws, not with the number of curves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.draws import hashed_uniform


@dataclass(frozen=True)
class ScenarioPreset:
    """Entry schedule and draw probabilities of one scenario."""

    name: str
    slots: int
    first_start_day: int
    step_days: int
    active_chance: float
    baseline_industry: str | None
    trials: int = 999
    no_delay_chance: float = 0.7
    delay_days: int = 45
    multiplier_low: float = 0.8
    multiplier_width: float = 0.4
    horizon: int = 365


# The three scenario presets: slots, first slot day, days between slots,
# chance a slot is active, and the industry whose forecast is the baseline.
EDUCATION = ScenarioPreset("education", 12, 15, 30, 0.6, "Education")
FOOD_BEVERAGE = ScenarioPreset("food_beverage", 26, 5, 14, 0.93, "Food & Beverage")
HOSPITALITY = ScenarioPreset("hospitality", 5, 15, 70, 0.8, None)
PRESETS = {p.name: p for p in (EDUCATION, FOOD_BEVERAGE, HOSPITALITY)}

LIBRARY_COLUMNS = ["preset", "platform_number", "day_of_year", "daily_amount"]


def curve_library(curves: dict[str, DataFrame]) -> DataFrame:
    """Stack curve tables (``platform_index``, ``date_index``,
    ``daily_amount``) under their preset names."""
    parts = [
        df.select(
            F.lit(preset).alias("preset"),
            F.col("platform_index").cast("long").alias("platform_number"),
            F.col("date_index").cast("long").alias("day_of_year"),
            F.col("daily_amount").cast("long").alias("daily_amount"),
        )
        for preset, df in curves.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def draw_plan(spark: SparkSession, library: DataFrame, preset: ScenarioPreset, seed: int) -> DataFrame:
    """Random entrant plan of every trial and slot of ``preset``.

    Each slot is active with the preset's chance; an active slot picks a
    curve uniformly from the preset's library (1..K, K counted from the
    library), no delay with ``no_delay_chance`` else ``delay_days``, and a
    multiplier uniform on [low, low + width).  Draws are hash-derived, so a
    seed gives the same plan on any cluster.
    """
    curves = (
        library.where(F.col("preset") == preset.name)
        .groupBy("preset")
        .agg(F.countDistinct("platform_number").alias("_k"))
    )
    slots = (
        spark.range(1, preset.trials + 1)
        .select(
            F.lit(preset.name).alias("preset"),
            F.col("id").alias("trial"),
            F.explode(F.sequence(F.lit(1), F.lit(preset.slots))).alias("slot"),
        )
        .withColumn("start_day", (F.lit(preset.first_start_day) + (F.col("slot") - 1) * preset.step_days).cast("int"))
    )
    u = {
        purpose: hashed_uniform(seed, "preset", "trial", "slot", F.lit(purpose))
        for purpose in ("active", "curve", "delay", "multiplier")
    }
    active = u["active"] < F.lit(preset.active_chance)
    return slots.join(curves, "preset", "left").select(
        "preset",
        "trial",
        F.col("slot").cast("int").alias("slot"),
        "start_day",
        active.alias("active"),
        F.when(active, F.floor(u["curve"] * F.col("_k")) + 1).cast("long").alias("platform_number"),
        F.when(active, F.when(u["delay"] < preset.no_delay_chance, 0).otherwise(preset.delay_days)).cast("int").alias("delay"),
        F.when(active, preset.multiplier_low + preset.multiplier_width * u["multiplier"]).cast("double").alias("multiplier"),
    )


def slot_entrants(spark: SparkSession, library: DataFrame, preset: ScenarioPreset, seed: int) -> DataFrame:
    """The entrants of ``draw_plan`` for every slot, active or not.

    ``chance_draw`` tells at which active chances the slot is active, ``delayed``
    whether its entrant waits.
    """
    always = draw_plan(spark, library, replace(preset, active_chance=1.0, delay_days=1), seed)
    return always.select(
        "preset", "trial", "slot", "start_day", "platform_number", "multiplier",
        (F.col("delay") > 0).alias("delayed"),
        hashed_uniform(seed, "preset", "trial", "slot", F.lit("active")).alias("chance_draw"),
    )


def entrant_series(draws: DataFrame, library: DataFrame, horizon: int = 365, keep_zero_days: bool = True) -> DataFrame:
    """Daily amount each active draw contributes: curve day ``c`` lands on
    day ``c + start_day + delay`` scaled by the multiplier, up to the horizon.
    Curve numbers missing from the library contribute nothing.  Sums that
    only need the money can drop zero curve days before the join."""
    active = draws.where(F.col("active")).select(
        "preset", "trial", "slot", "platform_number", "multiplier",
        (F.col("start_day") + F.coalesce(F.col("delay"), F.lit(0))).alias("_shift"),
    )
    curves = library if keep_zero_days else library.where(F.col("daily_amount") != 0)
    return (
        active.join(curves, ["preset", "platform_number"], "inner")
        .select(
            "preset",
            "trial",
            "slot",
            (F.col("day_of_year") + F.col("_shift")).cast("long").alias("day_of_year"),
            (F.col("multiplier") * F.col("daily_amount")).cast("double").alias("daily_amount"),
        )
        .where(F.col("day_of_year") <= horizon)
    )


def daily_totals(
    draws: DataFrame,
    library: DataFrame,
    baseline: DataFrame | None = None,
    horizon: int = 365,
) -> DataFrame:
    """Per preset, trial and day 1..horizon: the summed entrant amount plus
    the preset's baseline (``preset, day_of_year, daily_amount``) if given.

    The trial-by-day grid keeps days and trials without entrants at zero so
    they count in the medians.
    """
    grid = (
        draws.select("preset", "trial")
        .distinct()
        .select("preset", "trial", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(horizon).cast("long"))).alias("day_of_year"))
    )
    if baseline is not None:
        # The baseline holds one value per preset and day, so it is bounded by
        # presets x horizon and safe to broadcast.
        base = F.broadcast(baseline.select("preset", "day_of_year", F.col("daily_amount").cast("double").alias("_b")))
        grid = grid.join(base, ["preset", "day_of_year"], "left").select(
            "preset", "trial", "day_of_year", F.coalesce("_b", F.lit(0.0)).alias("daily_amount")
        )
    else:
        grid = grid.withColumn("daily_amount", F.lit(0.0))
    return (
        grid.unionByName(entrant_series(draws, library, horizon, keep_zero_days=False).drop("slot"))
        .groupBy("preset", "trial", "day_of_year")
        .agg(F.sum("daily_amount").cast("double").alias("daily_amount"))
    )


def trial_medians(totals: DataFrame) -> DataFrame:
    """Exact median of each trial's daily totals, zero days included."""
    return totals.groupBy("preset", "trial").agg(
        F.median("daily_amount").cast("double").alias("median_daily_amount")
    )


def quartiles(medians: DataFrame) -> DataFrame:
    """Trials and the 25th, 50th and 75th percentile of trial medians per
    preset, interpolated linearly between order statistics."""
    q = F.percentile("median_daily_amount", [0.25, 0.5, 0.75])
    return (
        medians.groupBy("preset")
        .agg(F.count(F.lit(1)).alias("trials"), q.alias("_q"))
        .select(
            "preset",
            "trials",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("p75"),
        )
    )


def box_stats(medians: DataFrame, whisker: float = 1.5, notch: float = 1.57) -> DataFrame:
    """Numbers behind a notched box plot of trial medians per preset."""
    q = F.percentile("median_daily_amount", [0.25, 0.5, 0.75])
    stats = medians.groupBy("preset").agg(F.count(F.lit(1)).alias("_n"), q.alias("_q")).select(
        "preset", "_n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    m = F.col("median_daily_amount")
    low = F.col("q1") - whisker * F.col("iqr")
    high = F.col("q3") + whisker * F.col("iqr")
    return (
        # One row of statistics per preset: a bounded broadcast.
        medians.join(F.broadcast(stats), "preset")
        .groupBy("preset", "q1", "median", "q3", "iqr", "_n")
        .agg(
            F.min(F.when(m >= low, m)).alias("whisker_low"),
            F.max(F.when(m <= high, m)).alias("whisker_high"),
            F.count(F.when((m < low) | (m > high), 1)).alias("outliers"),
        )
        .select(
            "preset",
            "q1",
            "median",
            "q3",
            "iqr",
            "whisker_low",
            "whisker_high",
            "outliers",
            (F.col("median") - notch * F.col("iqr") / F.sqrt("_n")).alias("notch_low"),
            (F.col("median") + notch * F.col("iqr") / F.sqrt("_n")).alias("notch_high"),
        )
    )


def sensitivity_medians(
    draws: DataFrame, library: DataFrame, baseline: DataFrame, chances: Sequence[int], delays: Sequence[int], horizon: int = 365
) -> DataFrame:
    """``(preset, trial, active_percent, delay_days, median_daily_amount)`` for
    every pair of an active chance in percent and a delay in days.

    ``draws`` describes an entrant for every slot, active or not, with
    ``chance_draw`` in [0, 1) and ``delayed``. All pairs reuse these entrants and
    are summed side by side in one aggregation, so they differ by their
    assumptions alone, and the curves are joined once.
    """
    pairs = [(chance, delay) for chance in chances for delay in delays]
    wait = F.when(F.col("delayed"), F.array(*map(F.lit, delays))).otherwise(F.array(F.lit(None).cast("int")))
    entrants = (
        draws.where(F.col("chance_draw") < max(chances) / 100)
        .select("preset", "trial", "chance_draw", "platform_number", "multiplier", "start_day", F.explode(wait).alias("_wait"))
        .join(library.where(F.col("daily_amount") != 0), ["preset", "platform_number"])
        .withColumn("day_of_year", F.col("day_of_year") + F.col("start_day") + F.coalesce("_wait", F.lit(0)))
        .where(F.col("day_of_year") <= horizon)
        .select("preset", "trial", "day_of_year", "chance_draw", "_wait", (F.col("multiplier") * F.col("daily_amount")).alias("_amount"))
    )
    days = (
        draws.select("preset", "trial")
        .distinct()
        .select("preset", "trial", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(horizon).cast("long"))).alias("day_of_year"))
        # At most one amount per preset and day.
        .join(F.broadcast(baseline.select("preset", "day_of_year", F.col("daily_amount").alias("_amount"))), ["preset", "day_of_year"], "left")
    )

    def total(chance: int, delay: int):
        counted = F.col("chance_draw").isNull() | (
            (F.col("chance_draw") < chance / 100) & (F.col("_wait").isNull() | (F.col("_wait") == delay))
        )
        return F.coalesce(F.sum(F.when(counted, F.col("_amount"))), F.lit(0.0))

    totals = (
        entrants.unionByName(days, allowMissingColumns=True)
        .groupBy("preset", "trial", "day_of_year")
        .agg(*[total(*pair).alias(f"_{n}") for n, pair in enumerate(pairs)])
    )
    medians = totals.groupBy("preset", "trial").agg(*[F.median(f"_{n}").alias(f"_{n}") for n in range(len(pairs))])
    columns = [
        F.struct(
            F.lit(chance).alias("active_percent"), F.lit(delay).alias("delay_days"), F.col(f"_{n}").alias("median_daily_amount")
        )
        for n, (chance, delay) in enumerate(pairs)
    ]
    return medians.select("preset", "trial", F.inline(F.array(*columns)))


def trial_breakdown(draws: DataFrame, library: DataFrame, horizon: int = 365) -> DataFrame:
    """Zero-filled daily contribution of every slot of each preset's last trial."""
    last = draws.groupBy("preset").agg(F.max("trial").alias("trial"))
    chosen = draws.join(last, ["preset", "trial"], "left_semi")
    grid = chosen.select(
        "preset", "trial", "slot", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(horizon).cast("long"))).alias("day_of_year")
    )
    amounts = entrant_series(chosen, library, horizon)
    return grid.join(amounts, ["preset", "trial", "slot", "day_of_year"], "left").select(
        "preset",
        F.col("slot").alias("id"),
        "day_of_year",
        F.coalesce("daily_amount", F.lit(0.0)).alias("daily_amount"),
    )
