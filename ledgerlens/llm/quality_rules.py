"""Rule-based document quality with host-level verdicts, in built-in functions only.

Every document is measured and checked against a few rules. The failures are
then aggregated by host. A host with few documents says little about itself,
so its failure rate is shrunk towards the rate of all hosts by a beta prior
whose strength is fitted to the hosts (method of moments). The shrunk rate
grades the softer rules: on a host like the others a document may exceed them a
little, on a worse one less, and where most documents fail not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import SPACES, store, words

WINDOW = 5
# A host is suspect if its shrunk failure rate is above this share.
SUSPECT_RATE = 0.5
# Soft excess that costs a document its place on a host with the failure rate of all documents.
USUAL_EXCESS = 2.0


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(tokens: Column) -> Column:
    """Words in windows of five that occur twice or more in the text, the first included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        # Equal windows stand side by side once sorted with their positions.
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(rows: Column) -> Column:
            def again(row: Column, i: Column) -> Column:
                before = F.get(rows, i - 1)["h"].eqNullSafe(row["h"])
                return before | F.get(rows, i + 1)["h"].eqNullSafe(row["h"])

            return F.sort_array(F.transform(F.filter(rows, again), lambda row: row["i"]))

        def span(at: Column) -> Column:
            gaps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return _let(_let(placed, positions), span)

    counted = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(tokens) > WINDOW, counted).otherwise(0)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures the rules use, each a ``long`` over the whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (markup
    and currency symbols), ``n_lines`` (with a word), ``n_dup_lines`` (equal to
    an earlier one) and ``n_repeat_words``. NULL texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = _let(
        words(F.col(text_col)),
        lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
        ),
    )
    line_counts = _let(lines, lambda found: F.struct(F.size(found).alias("n"), F.size(F.array_distinct(found)).alias("different")))
    return (
        docs.withColumns({"_words": measures, "_lines": line_counts, "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")})
        .withColumns(
            {
                "n_words": F.col("_words.n_words"),
                "word_chars": F.col("_words.word_chars"),
                "n_repeat_words": F.col("_words.n_repeat_words"),
                "n_lines": F.col("_lines.n").cast("long"),
                "n_dup_lines": (F.col("_lines.n") - F.col("_lines.different")).cast("long"),
            }
        )
        .drop("_words", "_lines")
    )


def base_failed() -> Column:
    """Too short, or over a fifth of the words repeat."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def soft_failed() -> Column:
    """Over a tenth symbols per word, over 30% repeated lines, or words of unusual mean length."""
    return (
        (10 * F.col("n_symbols") > F.col("n_words"))
        | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
        | (F.col("word_chars") < 3 * F.col("n_words"))
        | (F.col("word_chars") > 12 * F.col("n_words"))
    )


def soft_excess() -> Column:
    """How many times its limit each broken soft rule reaches, summed over them; 0 if none is broken."""
    reached = [
        (10 * F.col("n_symbols"), F.col("n_words")),
        (10 * F.col("n_dup_lines"), 3 * F.col("n_lines")),
        (3 * F.col("n_words"), F.col("word_chars")),
        (F.col("word_chars"), 12 * F.col("n_words")),
    ]
    return sum((F.when(value > limit, value / limit).otherwise(0.0) for value, limit in reached), F.lit(0.0))


def host_rates(failures: DataFrame) -> DataFrame:
    """``(host, n_docs, n_failed, rate, usual)`` from ``failures(host, failed)``.

    ``usual`` is the failure rate of all documents.
    ``rate`` is the posterior mean under a beta prior with the mean and
    variance of the host rates. Where the hosts differ no more than chance
    makes them, the prior outweighs any single host.
    """
    hosts = failures.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("failed").alias("n_failed"))
    own = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.coalesce(F.var_samp(own), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n_docs")).alias("per_doc")
    )
    noise = F.col("mean") * (1 - F.col("mean"))
    # Variance between hosts beyond that of drawing their documents.
    between = F.greatest(F.col("spread") - noise * F.col("per_doc"), noise * 1e-6, F.lit(1e-12))
    weight = F.greatest(noise / between - 1, F.lit(0.0))
    rate = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    # The prior is one row.
    return hosts.join(F.broadcast(prior.select("mean", weight.alias("weight")))).select("host", "n_docs", "n_failed", rate.alias("rate"), F.col("mean").alias("usual"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures, rule results and the verdict ``kept`` for every row of ``docs``.

    ``kept`` is false if a base rule fails, or if the soft excess is too large
    for the host: over ``USUAL_EXCESS`` on a host that fails as often as all
    documents do, over half of that on one that fails twice as often, and so
    on; on a suspect host any soft failure counts. Documents without a host
    form one host. Repeated rows each count and each get their row; other
    columns are not returned.
    """
    rows = docs.select(F.col(id_col), F.col(host_col).alias("host"), F.col(text_col).alias("_text"))
    measured = measure(rows, "_text").drop("_text")
    measured = store(measured.withColumns({"base_failed": base_failed(), "soft_failed": soft_failed()}))
    rates = host_rates(measured.select("host", (F.col("base_failed") | F.col("soft_failed")).alias("failed")))
    verdicts = store(rates.select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"), F.col("usual").alias("_usual")))
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
    too_much = (F.col("host_rate") > SUSPECT_RATE) | (soft_excess() * F.col("host_rate") > USUAL_EXCESS * F.col("_usual"))
    return joined.withColumn("kept", ~(F.col("base_failed") | (F.col("soft_failed") & too_much))).drop("_usual")
