"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2r`` bits share a variant that
differs from each of them in at most ``r`` bits. Every distinct fingerprint
therefore emits all its variants within ``r`` bits, and fingerprints that meet
in a variant are linked. Variants are shuffled by their leading bits: a
fingerprint travels once to each leading-bit pattern that its variants have,
and the variants with that pattern are spelled out and sorted in the task, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.sizing import broadcast_if_small
from ledgerlens.llm.common import store
from ledgerlens.llm.components import connected_components

# Variants spelled out and sorted at a time.
BLOCK = 1 << 20
# Fingerprints per leading-bit pattern above which more leading bits are used.
PER_PATTERN = 2_000_000
# Bits by which a crowded pattern is split.
SPLIT = 4


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(tokens) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, fingerprint long)`` per row of ``docs``; NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


@lru_cache(maxsize=256)
def _flips(bits: int, most: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with at most ``most`` bits set."""
    masks = [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(bits), k)]
    return np.array(masks, dtype=np.uint64)


def _meet(prints: np.ndarray, spare: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Pairs of fingerprints that meet in a variant, as rows of two.

    The variants agree above the lowest ``bits`` bits, and each fingerprint
    may still flip ``spare`` of those. Too many variants are split by the next
    bit, so memory stays bounded however many fingerprints come together.
    """
    if len(prints) < 2:
        return
    if bits and sum(int((spare == s).sum()) * sum(comb(bits, k) for k in range(s + 1)) for s in np.unique(spare).tolist()) > BLOCK:
        own = (prints >> np.uint64(bits - 1)) & np.uint64(1)
        for value in (0, 1):
            left = spare - (own != value)
            yield from _meet(prints[left >= 0], left[left >= 0], bits - 1)
        return
    low = np.uint64((1 << bits) - 1)
    variants, owners = [], []
    for s in np.unique(spare).tolist():
        mine, masks = np.flatnonzero(spare == s), _flips(bits, s)
        variants.append((((prints[mine] & low)[:, None]) ^ masks[None, :]).ravel())
        owners.append(np.repeat(mine, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant, kind="stable")
    variant, owner = variant[order], owner[order]
    new = np.concatenate(([True], variant[1:] != variant[:-1]))
    if new.all():
        return
    # All owners of one variant lie within the full distance of each other,
    # so linking each to the first keeps every connection.
    first = owner[np.flatnonzero(new)[np.cumsum(new) - 1]]
    pairs = np.unique(np.stack([first[~new], owner[~new]], axis=1), axis=0)
    yield prints[pairs]


def _spread(rows: DataFrame, lead: int, more: int, half: int) -> DataFrame:
    """``rows(fingerprint, spare, pattern)`` once for each way to flip the next ``more`` bits after ``lead``.

    ``spare`` is the number of flips a fingerprint has left and ``pattern`` the leading bits after those made.
    """
    moves = F.array(*[F.struct(F.lit(int(m)).cast("long").alias("mask"), F.lit(int(m).bit_count()).alias("flips")) for m in _flips(more, half)])
    own = F.shiftrightunsigned("fingerprint", 64 - lead - more).bitwiseAND(F.lit((1 << more) - 1).cast("long"))
    return rows.withColumn("move", F.explode(moves)).where("move.flips <= spare").select(
        "fingerprint",
        (F.col("spare") - F.col("move.flips")).alias("spare"),
        F.shiftleft("pattern", more).bitwiseOR(own.bitwiseXOR(F.col("move.mask"))).alias("pattern"),
    )


def _links_within(routed: DataFrame, lead: int, max_bits: int) -> DataFrame:
    """Links between the fingerprints that share a pattern of ``lead`` bits."""

    def meet(group: pa.Table) -> pa.Table:
        marks = group["fingerprint"].to_numpy().view(np.uint64)
        found = [p[np.bitwise_count(p[:, 0] ^ p[:, 1]) <= max_bits] for p in _meet(marks, group["spare"].to_numpy().astype(np.int64), 64 - lead)]
        pairs = np.concatenate([np.empty((0, 2), np.uint64), *found]).view(np.int64)
        pairs = np.unique(np.sort(pairs, axis=1), axis=0)
        return pa.table({"a": np.ascontiguousarray(pairs[:, 0]), "b": np.ascontiguousarray(pairs[:, 1])})

    return routed.groupBy("pattern").applyInArrow(meet, "a long, b long")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints at most ``max_bits`` apart.

    The links connect exactly the fingerprints that such distances connect;
    a pair that is also connected through a shared neighbour may be left out.
    ``prints`` has one row per distinct ``fingerprint``. ``max_bits`` is even,
    so that both halves of the way are equally long. Patterns that too many
    fingerprints share are split by further bits, so no task gets an unbounded group.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    half = max_bits // 2
    total, lead = prints.count(), 8
    while total * sum(comb(lead, k) for k in range(half + 1)) >> lead > PER_PATTERN and lead < 24:
        lead += 1
    start = prints.select("fingerprint", F.lit(half).alias("spare"), F.lit(0).cast("long").alias("pattern"))
    routed, links = _spread(start, 0, lead, half), []
    while lead + SPLIT < 64:
        crowded = store(routed.groupBy("pattern").count().where(F.col("count") > PER_PATTERN).select("pattern"))
        if crowded.isEmpty():
            break
        crowded = broadcast_if_small(crowded)
        links.append(_links_within(routed.join(crowded, "pattern", "left_anti"), lead, max_bits))
        routed = store(_spread(routed.join(crowded, "pattern"), lead, SPLIT, half))
        lead += SPLIT
    links.append(_links_within(routed, lead, max_bits))
    return reduce(DataFrame.unionByName, links).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits. Texts that are NULL, empty or without words
    share fingerprint zero and are linked like any other. Rows with a NULL id
    take part and are named by the smallest other id of their group, NULL if
    there is none; repeated rows stay repeated. Other columns are ignored.
    """
    marked = store(with_fingerprint(docs, shingle, id_col, text_col))
    prints = store(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    groups = connected_components(near_links(prints.select("fingerprint"), max_bits))
    # A fingerprint without links is its own group.
    joined = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = store(joined)
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = store(joined.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(id_col, _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def _hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")
