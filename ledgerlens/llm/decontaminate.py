"""Search for benchmark items inside documents, in built-in functions only.

An item counts as contained when at least a given share of its word shingles
occurs in a document. Items are short and documents can be long, so sketches
of documents would miss them. Instead the items are sketched: each keeps its
smallest shingle hashes (MinHash), as many as its size partition needs so that
a document with enough of the shingles has at least one of the sketch.
Documents are probed with all their shingles, and every pair found is verified
by the exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.sizing import broadcast_if_small
from ledgerlens.llm.common import store

SHINGLE = 5
CONTAINMENT = 0.8


def shingles(text: Column, length: int = SHINGLE) -> Column:
    """Distinct hashes of the word shingles of a text.

    Words are runs of letters and digits in lower case. Fewer words than a
    shingle are one shingle; NULL and texts without words have none.
    """
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\p{M}]+"), "")

    def hashed(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (length - 1), F.lit(1)))
        return F.when(F.size(found) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, length))))

    return F.array_distinct(F.coalesce(F.transform(F.array(tokens), hashed)[0], F.array().cast("array<bigint>")))


def sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(group, hash)``: the smallest hashes of each item ``(group, shingles)``.

    Items are partitioned by size in powers of two. The sketch length follows
    from the largest size in the partition: it exceeds the number of shingles
    that a document may lack.
    """
    top = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    length = (F.floor(top * (1 - containment) + 1e-9) + 1).cast("int")
    return items.where(F.size("shingles") > 0).select("group", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), length)).alias("hash"))


def find_contaminated(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark text that it contains.

    Returns ``id_col``, ``items`` (the ids of all items with that text),
    ``n_shingles``, ``n_found`` and ``containment``. Items that are equal in
    their shingles are searched once. Items without words are never found, and
    items of fewer than five words only in documents that consist of them. Rows
    that share an id count as one document with all their shingles; rows with a NULL id are not
    searched, as a finding could not name them.
    """
    known = items.select(F.col(item_col).alias("item"), F.array_sort(shingles(F.col(text_col))).alias("shingles"))
    known = known.groupBy("shingles").agg(F.sort_array(F.collect_set("item")).alias("items"))
    known = store(known.withColumn("group", F.xxhash64("shingles")))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    probes = texts.select("doc", F.explode(shingles(F.col("text"))).alias("hash"))
    pairs = store(probes.join(broadcast_if_small(store(sketches(known, containment))), "hash").select("doc", "group").distinct())
    # The documents of a pair are read again, each once, and matched shingle by shingle.
    named = broadcast_if_small(pairs.select("doc").distinct())
    own = texts.join(named, "doc", "left_semi").select("doc", F.explode(shingles(F.col("text"))).alias("hash")).distinct()
    sought = pairs.join(broadcast_if_small(known.select("group", "shingles")), "group").select("doc", "group", F.explode("shingles").alias("hash"))
    counts = sought.join(own, ["doc", "hash"]).groupBy("doc", "group").agg(F.count(F.lit(1)).alias("n_found"))
    verified = counts.join(broadcast_if_small(known.select("group", "items", F.size("shingles").alias("n_shingles"))), "group")
    verified = verified.where(F.col("n_found") >= containment * F.col("n_shingles") - 1e-9)
    verified = verified.select(F.col("doc").alias(id_col), "items", "n_shingles", F.col("n_found").cast("int").alias("n_found"))
    return verified.withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the documents that contain a benchmark item; NULL ids stay."""
    found = store(find_contaminated(docs, items, id_col=id_col).select(id_col).distinct())
    return docs.join(broadcast_if_small(found), id_col, "left_anti")
