"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams in order. A
document is given the language whose profile is nearest to its own by the
out-of-place distance: the sum of how far each of the document's n-grams
stands from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
UNKNOWN = "und"
# n-gram codes held before they are counted together.
BLOCK = 1 << 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: the code of a letter, 1 (a word boundary) for anything else."""
    points = np.arange(0x110000, dtype=np.uint64)
    is_letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, points + 1, 1).astype(np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """Codes of the letter n-grams, one to three long, of a lower-cased text.

    Two-letter and three-letter n-grams include word boundaries.
    """
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate(([1], codes, [1])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] > 1) | (codes[:-1] > 1)))]
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    return np.concatenate((codes[codes > 1], pairs, (codes[:-2] << np.uint64(42)) | pairs[1:])) if len(codes) > 2 else codes[:0]


class Profiles(NamedTuple):
    """``ranks[i, j]`` is the place of n-gram ``grams[i]`` in the profile of ``languages[j]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``(lang, gram, n)``: how often each n-gram occurs per ``lang`` over all of ``texts(lang, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        held: dict[str, list[np.ndarray]] = {}
        waiting: dict[str, int] = {}

        def merge(lang: str) -> None:
            grams, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
            waiting[lang] = 0
            if lang in totals:
                grams, where = np.unique(np.concatenate((totals[lang][0], grams)), return_inverse=True)
                n = np.bincount(where, np.concatenate((totals[lang][1], n))).astype(np.int64)
            totals[lang] = grams, n

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.setdefault(lang, []).append(ngrams(text.as_py()))
                waiting[lang] = waiting.get(lang, 0) + len(held[lang][-1])
                if waiting[lang] > BLOCK:
                    merge(lang)
        for lang in list(held):
            merge(lang)
        for lang, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts = texts.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_profiles(texts: DataFrame, size: int = PROFILE) -> Profiles:
    """The profiles of the languages in ``texts(lang, text)``.

    Counts cover every row; rows without a language or text are left out.
    Equally frequent n-grams are ordered by their code. The model has ``size``
    rows per language at most.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    known = count_ngrams(texts.where("lang is not null and text is not null"))
    rows = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).collect()
    languages = sorted({r["lang"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], np.int64).view(np.uint64))
    ranks = np.full((len(grams) + 1, len(languages)), -1, np.int64)
    for r in rows:
        ranks[np.searchsorted(grams, np.uint64(r["gram"])), languages.index(r["lang"])] = r["rank"] - 1
    return Profiles(languages, grams, ranks)


def identify(text: str | None, profiles: Profiles, size: int = PROFILE) -> tuple[str, float]:
    """The nearest language of a text, and 1 less the share of the largest possible distance."""
    grams, n = np.unique(ngrams(text), return_counts=True)
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0
    top = grams[np.argsort(-n, kind="stable")[:size]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    at = np.where(profiles.grams[at] == top, at, len(profiles.grams))
    places = profiles.ranks[at]
    distance = np.where(places < 0, size, np.abs(places - np.arange(len(top))[:, None])).sum(axis=0)
    best = int(distance.argmin())
    return profiles.languages[best], float(1 - distance[best] / (size * len(top)))


def identify_languages(docs: DataFrame, profiles: Profiles, size: int = PROFILE, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    A NULL text, a text without letters and any text under an empty model get
    ``und`` and score 0. Of equally near languages the first by name wins.
    Columns with these two names in the input are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, profiles, size) for t in texts], columns=["lang_pred", "score"])

    found = docs.drop("lang_pred", "score").withColumn("lang_pred", run(text_col))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
