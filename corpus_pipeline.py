"""From raw documents to packed training sequences, one stored table per stage.

Every stage takes the documents its predecessor kept and returns those it
keeps, with the columns of the documents; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.sizing import broadcast_if_small
from ledgerlens.llm import decontaminate, jobs, packing, quality_model, simhash, substrings
from ledgerlens.llm.common import shared_folder, store


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier does not reject; NULL texts are scored like empty ones."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    machine = quality_model.learn(docs, labels, F.lit(True))
    return quality_model.with_score(docs, machine).where(F.col("score") >= jobs.GOOD_SCORE).drop("score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of every near-duplicate group, that with the smallest id.

    Of rows that share this id one stays, and one without an id only if the
    whole group has none. Texts that are NULL or have no words are one group.
    """
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()))
    # Ordered by id, with NULL last; the row number tells repeated ids apart.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicate_groups(rows.select(key.alias("key"), "text"), shingle=4, max_bits=4, id_col="key")
    copies = store(groups.where("key <> component_id").select("key._row"))
    return rows.join(broadcast_if_small(copies), "_row", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, less the lines, paragraphs and passages that an earlier one has too.

    NULL texts stay NULL; ``n_chars`` is counted anew where the documents have it.
    """
    cleaned = substrings.remove_repeats(docs).select(docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a benchmark item; those without an id stay."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The kept documents' tokens, packed into sequences."""
    return packing.pack(docs, jobs.tokenizer_json(), jobs.END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``<base>/documents.parquet``, each written and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
