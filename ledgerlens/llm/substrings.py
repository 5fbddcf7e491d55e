"""Removal of lines, paragraphs and passages that repeat across documents.

Lines and paragraphs are normalised and hashed, their digests are grouped over
all documents, and the earliest document keeps each; the others lose it. Text
pasted into a line is no unit of its own. For it, every passage, a number of
words in a row wherever it starts, is a unit as well. To keep their number low,
each is filed under an anchor: the smallest hash of the half-length runs in it.
Equal passages have equal anchors and neighbouring ones mostly share theirs, so
only passages whose anchor stands in several documents are grouped. Short units
stay, however common they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ledgerlens.llm.common import store

# Odd, so that it has an inverse among the 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` hashed words in a row."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)])
    found = (sums[length:] - sums[:-length]) * _powers(_INVERSE, len(words) - length + 1)
    return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def split_units(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """The words of a text in lower case, and where its lines and paragraphs start and end among them.

    Paragraphs are lines without an empty one between them.
    """
    said, units, start, lines = [], [], 0, 0
    for line in [*text.lower().split("\n"), ""]:
        words = line.split()
        if words:
            units.append((len(said), len(said) + len(words)))
            said += words
            lines += 1
        else:
            if lines > 1:
                units.append((start, len(said)))
            start, lines = len(said), 0
    return said, units


def digests(said: list[str], units: list[tuple[int, int]]) -> np.ndarray:
    """Two 64-bit hashes of each unit, the second one positive."""
    found = [divmod(xxhash.xxh3_128_intdigest(" ".join(said[a:b])), 1 << 64) for a, b in units]
    pairs = np.array(found, np.uint64).reshape(-1, 2)
    pairs[:, 1] = (pairs[:, 1] >> np.uint64(2)) + np.uint64(1)
    return pairs.view(np.int64)


def passages(said: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor and the hash of the ``length`` words from each word on; shorter texts have none."""
    if len(said) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words = np.fromiter(map(xxhash.xxh64_intdigest, said), np.uint64, len(said))
    half = (length + 1) // 2
    anchors = np.lib.stride_tricks.sliding_window_view(_runs(words, half), length - half + 1).min(axis=1)
    return anchors.view(np.int64), _runs(words, length).view(np.int64)


def _again(hashes: np.ndarray, length: int) -> np.ndarray:
    """Whether each passage stands earlier in the same text, without overlap."""
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return np.arange(len(hashes)) - first[which] >= length


def _covered(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``count`` words lie in one of the ranges."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _in_units(said: list[str], units: list[tuple[int, int]], foreign: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in lines and paragraphs whose digest is in ``foreign``."""
    long = [(a, b) for a, b in units if b - a >= length]
    at = np.array(long, np.int64).reshape(-1, 2)[np.isin(digests(said, long)[:, 0], foreign)]
    return _covered(len(said), at[:, 0], at[:, 1])


def repeated_spans(text: str, foreign: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Character spans of the units in ``foreign`` and of passages that stand earlier in the same text."""
    said, units = split_units(text)
    if len(said) < length:
        return []
    _, hashes = passages(said, length)
    starts = np.flatnonzero(np.isin(hashes, foreign) | _again(hashes, length))
    gone = _in_units(said, units, foreign, length) | _covered(len(said), starts, starts + length)
    ends = [m.end() for m in re.finditer(r"\S+", text)]
    ends[-1] = len(text)
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
    return [(ends[a - 1] if a else 0, ends[b - 1]) for a, b in edges]


def remove_repeats(
    docs: DataFrame, min_run: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines, paragraphs and passages of ``min_run`` words or more that an earlier document has too.

    Adds ``removed``, the removed spans as ``array<struct<start, end>>`` in
    characters of the original text; the remaining text keeps its order. Case
    and white space don't count. The document with the smallest id keeps a
    unit; NULL ids rank last. Rows that share an id count as one document for
    ownership. NULL texts stay NULL, a text that repeats as a whole becomes
    empty, and no row is dropped. A column named ``removed`` in the input is
    replaced.
    """

    def list_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests of lines and paragraphs, anchors (``rest`` 0), and a mark (-1) on texts that repeat themselves."""
        for batch in batches:
            rows, found = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
            for row, text in enumerate(batch.column(2)):
                said, units = split_units(text.as_py())
                if len(said) < min_run:
                    continue
                anchors, hashes = passages(said, min_run)
                anchors = np.unique(anchors)
                repeats = np.full((int(_again(hashes, min_run).any()), 2), (0, -1))
                long = digests(said, [(a, b) for a, b in units if b - a >= min_run])
                found.append(np.concatenate([long, np.stack([anchors, np.zeros_like(anchors)], axis=1), repeats]))
                rows.append(np.full(len(found[-1]), row))
            at, keys = pa.array(np.concatenate(rows)), np.concatenate(found)
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(keys[:, 0]), pa.array(keys[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "unnamed", "unit", "rest"])

    def list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages under shared anchors, for texts that are not repeated line by line."""
        for batch in batches:
            rows, found = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
            for row, (text, shared) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                said, units = split_units(text.as_py())
                known = shared.values.to_numpy()
                if not _in_units(said, units, known, min_run).all():
                    keys = np.stack(passages(said, min_run), axis=1)
                    found.append(keys[np.isin(keys[:, 0], known)])
                    rows.append(np.full(len(found[-1]), row))
            at, keys = pa.array(np.concatenate(rows)), np.concatenate(found)
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(keys[:, 1]), pa.array(keys[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "unnamed", "unit", "rest"])

    def with_owner(found: DataFrame) -> DataFrame:
        """The units that several documents have, with the earliest as ``owner``."""
        owners = found.groupBy("unit", "rest").agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.count("unnamed").alias("others"))
        owners = store(owners.where("owner < last or (owner is not null and others > 0)").select("unit", "rest", "owner"))
        return found.join(owners, ["unit", "rest"])

    def by_document(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy(F.col("id").alias("_id"), F.col("unnamed").alias("_unnamed")).agg(F.collect_set("unit").alias(name))

    kind = docs.schema[id_col].dataType.simpleString()
    keys = f"id {kind}, unnamed long, unit long, rest long"
    # Documents without an id are told apart by their text.
    unnamed = F.when(F.col(id_col).isNull(), F.xxhash64(text_col))
    texts = docs.select(F.col(id_col).alias("id"), unnamed.alias("unnamed"), F.col(text_col).alias("text")).where("text is not null")
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("unnamed").eqNullSafe(F.col("_unnamed"))
    earlier = "id is null or owner < id"

    listed = store(texts.mapInArrow(list_units, keys))
    shared = store(with_owner(listed.where("rest >= 0")).where(f"rest = 0 or {earlier}").select("id", "unnamed", "unit", "rest"))
    candidates = texts.join(by_document(shared, "shared"), same).select("id", "unnamed", "text", "shared")
    pasted = with_owner(store(candidates.mapInArrow(list_passages, keys))).where(earlier)
    foreign = pasted.select("id", "unnamed", "unit").unionByName(shared.where("rest > 0").drop("rest"))
    foreign = by_document(foreign.unionByName(listed.where("rest < 0").drop("rest")), "_foreign")

    rest = [c for c in docs.columns if c != "removed"]
    schema = StructType([*docs.select(rest).schema, StructField("removed", DataType.fromDDL("array<struct<start:int,end:int>>"))])
    at, spans_type = rest.index(text_col), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, known in zip(batch.column(at), batch.column(len(rest)), strict=True):
                text, spans = text.as_py(), []
                if text is not None and known.is_valid:
                    spans = repeated_spans(text, known.values.to_numpy(), min_run)
                    ends = [0, *(end for _, end in spans)]
                    text = "".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)], strict=True))
                kept.append(text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            columns = [*batch.columns[: len(rest)], pa.array(removed, spans_type)]
            columns[at] = pa.array(kept, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    marked = docs.select(rest).join(foreign, docs[id_col].eqNullSafe(foreign["_id"]) & unnamed.eqNullSafe(foreign["_unnamed"]), "left")
    return marked.select(*[docs[c] for c in rest], foreign["_foreign"]).mapInArrow(cut, schema)
