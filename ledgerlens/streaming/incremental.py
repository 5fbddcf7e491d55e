"""Micro-batch maintenance of the clean and the enriched payout tables.

Both maintainers consume raw payout files in arrival order (one file per
received day, several days per micro-batch) and write only partitions keyed
by the micro-batch id or recomputed from earlier micro-batches, so replaying
the last micro-batch after a failure leaves the tables unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.config import DEFAULT_RULES, LifecycleRules
from ledgerlens.functions.dates import date_lit, utc_day
from ledgerlens.functions.sizing import broadcast_if_small
from ledgerlens.operators.enrich import enrich_payouts
from ledgerlens.operators.quality import PAYOUT_COLUMNS, with_reason
from ledgerlens.sources.tables import InputTables, path_exists
from ledgerlens.streaming.store import (
    overwrite_partitions,
    payout_stream,
    replace_partitions,
    restrict,
    touched_partitions,
    with_layout,
)

# Tables of the enriched payouts, one partition per micro-batch.
ID_SCHEMA = "payout_id bigint, epoch int"
EVENT_SCHEMA = "platform_id string, has_early int, epoch int"
ENRICHED_SCHEMA = (
    "payout_id bigint, date timestamp, platform_id string, recipient_id string, count bigint, amount bigint, "
    "received_at timestamp, recipient_industry string, recipient_country string, platform_industry string, "
    "platform_country string, is_refund int, day_of_week int, new_platform int, epoch int"
)


def _earlier(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("epoch") < epoch_id)


@dataclass
class CleanMerger:
    """Merge each micro-batch's valid payouts into the clean table by
    payout_id (insert when absent) and quarantine its invalid rows."""

    target: str
    quarantine: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        flagged = with_reason(batch)
        invalid = flagged.where(F.col("reason").isNotNull()).withColumn("epoch", F.lit(epoch_id))
        overwrite_partitions(invalid, self.quarantine, ["epoch"])
        received = with_layout(flagged.where(F.col("reason").isNull()).select(*PAYOUT_COLUMNS))
        valid = received.dropDuplicates(["payout_id"])
        earlier = _earlier(spark, self.target, epoch_id)
        if earlier is not None:
            keys = touched_partitions(received, ["month", "day"])
            known = restrict(earlier, ["month", "day"], keys).select("payout_id")
            valid = valid.join(known, "payout_id", "left_anti")
        replace_partitions(valid.withColumn("epoch", F.lit(epoch_id)), self.target, ["month", "epoch"])


@dataclass
class EnrichedMaintainer:
    """Keep the enriched payout table equal to the enrichment of every
    distinct payout received so far.

    New payouts are those whose id no earlier micro-batch stored. Copies of a
    payout agree in every column, so they are found among the payouts of their
    recipient, where the merchants are joined as well: whole payouts are
    shuffled once for both. When a late
    payout turns the new-platform flag of a platform off, that platform's
    earlier rows are written again with the new flag, and ``read`` leaves out
    the old versions: a flag is only ever turned off, so those are the rows of
    such a platform that still have it on. Each micro-batch writes its own
    partitions and reads those of earlier ones, which never change. So a stop
    at any moment loses nothing, and a replay gives the same tables.
    Dimension tables are read whole on every micro-batch.
    """

    base: str
    root: str
    rules: LifecycleRules = DEFAULT_RULES

    @property
    def ids(self) -> str:
        return f"{self.root}/ids"

    @property
    def events(self) -> str:
        return f"{self.root}/platform_events"

    @property
    def target(self) -> str:
        return f"{self.root}/enriched"

    def _stored(self, spark: SparkSession, table: str, schema: str, epoch_id: int | None = None) -> DataFrame:
        """A table's rows of micro-batches before ``epoch_id``; none before the first."""
        if not path_exists(spark, table):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(table)
        return rows if epoch_id is None else rows.where(F.col("epoch") < epoch_id)

    def _flags(self, spark: SparkSession, epoch_id: int | None = None) -> DataFrame:
        """``(platform_id, prior_early)``: whether a platform was seen before the cutoff."""
        events = self._stored(spark, self.events, EVENT_SCHEMA, epoch_id)
        return events.groupBy("platform_id").agg(F.max("has_early").alias("prior_early"))

    def _turned_off(self, spark: SparkSession) -> DataFrame:
        """Platforms first seen without a payout before the cutoff that got one in a
        later micro-batch. Only these have old versions, and they are few."""
        seen = self._stored(spark, self.events, EVENT_SCHEMA).groupBy(F.col("platform_id").alias("_late")).agg(
            F.min("epoch").alias("first"), F.min(F.when(F.col("has_early") == 1, F.col("epoch"))).alias("early")
        )
        return seen.where("early > first").select("_late")

    def read(self, spark: SparkSession) -> DataFrame:
        """The enriched payouts received so far, without old versions."""
        rows = self._stored(spark, self.target, ENRICHED_SCHEMA)
        late = broadcast_if_small(self._turned_off(spark))
        outdated = rows["platform_id"].eqNullSafe(late["_late"]) & (rows["new_platform"] == 1)
        return rows.join(late, outdated, "left_anti").drop("epoch")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        dims = InputTables(spark, self.base)
        received = batch.select(*PAYOUT_COLUMNS)
        known = self._stored(spark, self.ids, ID_SCHEMA, epoch_id).select("payout_id")
        again = known.join(received.select("payout_id"), "payout_id", "left_semi").persist()
        rows = received.repartition("recipient_id").dropDuplicates(["recipient_id", "payout_id"])
        rows = rows.join(broadcast_if_small(again), "payout_id", "left_anti").select(*PAYOUT_COLUMNS).persist()

        early = F.when(utc_day("date") < date_lit(self.rules.new_platform_cutoff), 1).otherwise(0)
        batch_events = rows.groupBy("platform_id").agg(F.max(early).alias("has_early")).persist()
        prior = self._flags(spark, epoch_id)
        combined = batch_events.join(prior, batch_events["platform_id"].eqNullSafe(prior["platform_id"]), "left").select(
            batch_events["platform_id"],
            (1 - F.greatest(F.col("has_early"), F.coalesce(F.col("prior_early"), F.lit(0)))).cast("int").alias("new_platform"),
            ((F.col("prior_early") == 0) & (F.col("has_early") == 1)).alias("_flipped"),
        ).persist()

        enriched = enrich_payouts(rows, dims.industries, dims.countries, self.rules, platform_flags=combined.drop("_flipped"))
        flipped = broadcast_if_small(combined.where("_flipped").select(F.col("platform_id").alias("_late")))
        earlier = self._stored(spark, self.target, ENRICHED_SCHEMA, epoch_id).drop("epoch")
        rewritten = earlier.join(flipped, earlier["platform_id"].eqNullSafe(flipped["_late"]), "left_semi")
        self._write(enriched.unionByName(rewritten.withColumn("new_platform", F.lit(0))), self.target, epoch_id)
        self._write(rows.select("payout_id"), self.ids, epoch_id)
        self._write(batch_events, self.events, epoch_id)
        for stored in (combined, batch_events, rows, again):
            stored.unpersist()

    def _write(self, rows: DataFrame, table: str, epoch_id: int) -> None:
        """Replace the partition of one micro-batch, from as many tasks as hold its rows."""
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{table}/epoch={epoch_id}")


def start_batches(
    spark: SparkSession, landing: str, handler, checkpoint: str, files_per_trigger: int = 30, available_now: bool = True
) -> StreamingQuery:
    """Feed the raw payout files of ``landing``, oldest first, to ``handler``
    in micro-batches of ``files_per_trigger`` files."""
    writer = (
        payout_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
