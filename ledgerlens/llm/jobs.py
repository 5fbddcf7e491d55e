"""Text preparation jobs ``(spark, base)`` over the tables ``<base>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, html, language, minhash_join, packing, quality_model, quality_rules, simhash, substrings, url_rules

# Sites with a set verdict; everything else is judged by the labels of its host and by topic.
SITES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
GOOD_SCORE = 0.3


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _remainder(column: str, divisor: int) -> Column:
    """A stable share of the ids, for held-out rows."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(-1))


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition from ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_main_text(_table(spark, base, "pages").select("page_id", "url", "html"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, up to 4 bits apart."""
    return simhash.near_duplicate_groups(_table(spark, base, "documents"), shingle=4, max_bits=4)


def documents_with_equal_shingles(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles."""
    return minhash_join.near_duplicate_groups(_table(spark, base, "documents"), shingle=4, percent=80)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has too."""
    return substrings.remove_repeats(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the profiles."""
    docs = _table(spark, base, "documents").withColumn("held_out", _remainder("doc_id", 4) == 2)
    profiles = language.learn_profiles(docs.where(~F.col("held_out")).select("lang", "text"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge(_table(spark, base, "documents"))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "soft_failed", "host_rate"]
    return judged.select(names)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    return decontaminate.find_contaminated(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the site rules, blocked host labels and blocked topics allow every page's URL.

    ``rule`` names the site rule that decided; ``label`` the blocked label, or the topic with the words found.
    """
    rules = [url_rules.site_rule(*s) for s in SITES] + [url_rules.word_rule("block", w) for w in url_rules.BLOCKED_LABELS]
    rules += [rule for topic, phrases in url_rules.BLOCKED_TOPICS.items() for phrase in phrases for rule in url_rules.topic_rules(topic, phrase)]
    judged = url_rules.judge_urls(_table(spark, base, "pages").select("page_id", "url"), rules)
    by_site = F.col("rule").isin([site for _, site in SITES])
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict", F.when(~by_site, F.col("rule")).alias("label"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every token of every document stands in the packed sequences, with a checksum of each piece."""
    pieces = packing.pack(_table(spark, base, "documents"), tokenizer_json(), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of the fit."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    machine = quality_model.learn(docs, _table(spark, base, "labels"), _remainder("doc_id", 5) != 0)
    scored = quality_model.with_score(docs, machine).drop("text")
    return scored.withColumns({"held_out": _remainder("doc_id", 5) == 0, "predicted": (F.col("score") >= GOOD_SCORE).cast("int")})
