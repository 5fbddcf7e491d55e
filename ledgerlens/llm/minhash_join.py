"""Groups of documents whose shingle sets are nearly equal, by an inverted join of MinHash signatures.

Every distinct set is posted under each pair of coordinate and value of its
signature. Similar sets share many postings, so each set leaves out its most
frequent ones, as many as may be missed: two sets that share enough still meet
in their rarest common posting. Sets that meet are compared in full, in three steps:

1. Each set is compared with one leader, the set that leads most of its postings.
   This joins most copies of one text.
2. Sets are compared with the larger groups that they meet. A group is one
   partner, whose members are read in blocks and looked up by their shingles.
3. Sets outside these groups are compared with each other: large families, which
   resemble one leader but not enough to be linked with it, in blocks like groups,
   the others in pairs.

No pair is left out because others are alike: each that shares enough postings
is compared, unless it is connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.common import store
from ledgerlens.llm.components import connected_components

# Two sets that share 80 % of their shingles agree in fewer than 13 of 32 coordinates once in five million times.
COORDINATES, MATCHES = 32, 13
# Bits of a posting that name its coordinate and value; those above tell how many sets have it.
NAME_BITS = 40
# Members of a group that are looked up together, and sets that are compared with them by one task.
BLOCK, PART = 256, 4096
# Sets that make a family large, so that its pairs are not listed.
FAMILY = 32

_FACTORS = np.random.default_rng(13).integers(1 << 62, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1 << 17)
def _mark(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    marks = np.fromiter(map(_mark, words), np.uint64, len(words))
    count = max(min(len(words), 1), len(words) - shingle + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(min(shingle, len(words))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEP + marks[i : i + count]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest of the hashes in an order of its own."""
    least = [(hashes[i : i + 65536] * _FACTORS[:, None]).min(axis=1) for i in range(0, len(hashes), 65536)]
    return np.min(least, axis=0)


def _described(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Every row with ``n_shingles``, ``set_id`` (equal for equal sets, NULL for the empty one), ``signature`` and its text."""
    kind = docs.schema[id_col].dataType
    schema = pa.schema(
        [(id_col, to_arrow_type(kind)), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("signature", pa.list_(pa.int64())), ("text", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                sets = [shingle_set(t.as_py(), shingle) for t in batch.column(1).cast(pa.binary())]
                names = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
                marks = [signature(s).view(np.int64) if len(s) else None for s in sets]
                columns = [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(names, pa.int64()), pa.array(marks, pa.list_(pa.int64())), batch.column(1)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    names = f"`{id_col}` {kind.simpleString()}, n_shingles long, set_id long, signature array<long>, text string"
    return docs.select(id_col, text_col).mapInArrow(run, names)


def _postings(classes: DataFrame) -> DataFrame:
    """``(set_id, own)``: the postings that each set shares with others, rarest first, if they are enough for a match."""
    lists = classes.select("set_id", F.posexplode("signature").alias("place", "value")).select("set_id", F.xxhash64("place", "value").alias("list"))
    counts = lists.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    posting = F.shiftleft("n", NAME_BITS).bitwiseOR(F.col("list").bitwiseAND(F.lit((1 << NAME_BITS) - 1)))
    own = F.array_sort(F.collect_list(posting))
    return lists.join(counts, "list").groupBy("set_id").agg(own.alias("own")).where(F.size("own") >= MATCHES)


def _posted(sets: DataFrame, *columns: str) -> DataFrame:
    """``sets`` under each posting that may be the rarest one of a match."""
    return sets.select("set_id", *columns, F.explode(F.slice("own", F.lit(1), F.size("own") - MATCHES + 1)).alias("posting"))


def _leaders(sets: DataFrame) -> DataFrame:
    """``(set_id, block)``: for each set the one that leads most of its postings; the most typical set leads a posting."""
    weight = F.aggregate("own", F.lit(0).cast("long"), lambda total, p: total + F.shiftright(p, NAME_BITS))
    posted = store(_posted(sets.withColumn("weight", weight), "weight"))
    leaders = posted.groupBy("posting").agg(F.max(F.struct("weight", "set_id")).alias("leader"))
    led = posted.join(leaders, "posting").where("set_id <> leader.set_id").groupBy("set_id", "leader").agg(F.count(F.lit(1)).alias("n"))
    return led.groupBy("set_id").agg(F.max_by("leader.set_id", F.struct("n", "leader")).alias("block"))


def _groups_met(posted: DataFrame) -> DataFrame:
    """``(set_id, met, met_size)``: the larger groups of several sets that each set meets.

    ``posted`` has ``posting``, ``set_id``, its ``component`` and the component's ``size``.
    """
    partners = posted.where("size > 1").select("posting", F.col("component").alias("met"), F.col("size").alias("met_size")).distinct()
    larger = F.struct("met_size", "met") > F.struct("size", "component")
    return posted.join(partners, "posting").where(larger).select("set_id", "met", "met_size").distinct()


def _families(singles: DataFrame, led: DataFrame, sets: DataFrame) -> DataFrame:
    """``(set_id, family, family_size, number)``: the sets of large families, each in one of its family's blocks.

    A family shares enough postings with one leader without being similar to it.
    Sets that are ``attached`` to different groups are different families.
    """
    lead = sets.select(F.col("set_id").alias("block"), F.col("own").alias("lead"))
    near = singles.join(led, "set_id").join(lead, "block").where(F.size(F.array_intersect("own", "lead")) >= MATCHES)
    near = near.select("set_id", F.xxhash64("block", "attached").alias("family"))
    large = near.groupBy("family").agg(F.count(F.lit(1)).alias("family_size")).where(F.col("family_size") >= FAMILY)
    return near.join(large, "family").select("set_id", "family", "family_size", F.pmod(F.hash("set_id"), _blocks(F.col("family_size"))).alias("number"))


def _families_met(singles: DataFrame, families: DataFrame) -> DataFrame:
    """``(set_id, block)``: the blocks of each large family that has enough postings of a set.

    Of two blocks, only the sets of the later one are compared with the other.
    """
    posted = singles.select("set_id", "attached", F.explode("own").alias("posting"))
    held = posted.join(families, "set_id").groupBy("posting", F.col("family").alias("met"), F.col("family_size").alias("met_size")).agg(F.first("attached").alias("met_attached"))
    shared = posted.join(held, "posting").where(_apart("attached", "met_attached")).groupBy("set_id", "met", "met_size").agg(F.count(F.lit(1)).alias("n"))
    met = shared.where(F.col("n") >= MATCHES).join(families, "set_id", "left")
    met = met.select("set_id", "family", "number", "met", F.explode(F.sequence(F.lit(0), _blocks(F.col("met_size")) - 1)).alias("met_number"))
    later = F.col("family").isNull() | (F.struct("met", "met_number") <= F.struct("family", "number"))
    return met.where(later).select("set_id", F.xxhash64("met", "met_number").alias("block"))


def _singles_met(singles: DataFrame) -> DataFrame:
    """``(set_id, block)``: pairs of sets that share enough postings and are not ``attached`` to the same group."""
    posted = _posted(singles, "own", "attached")
    other = posted.select("posting", F.col("set_id").alias("block"), F.col("own").alias("other"), F.col("attached").alias("other_attached"))
    shared = F.array_intersect("own", "other")
    once = (F.col("set_id") < F.col("block")) & _apart("attached", "other_attached")
    # A pair is listed under its rarest common posting only.
    enough = (F.array_min(shared) == F.col("posting")) & (F.size(shared) >= MATCHES)
    return posted.join(other, "posting").where(once & enough).select("set_id", "block")


def _apart(one: str, other: str) -> Column:
    """Whether two sets are not known to be connected by the groups that they are attached to."""
    return F.coalesce(F.col(one) != F.col(other), F.lit(True))


def _confirmed(probes: DataFrame, members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between each probe and the members of its block that have the similarity asked for.

    ``probes`` and ``members`` have ``block`` and ``set_id``. Members with one ``component`` are connected, so one link to them is enough.
    So are members that an earlier probe was linked with.
    """
    parts = probes.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    asked = probes.join(parts, "block").select("block", F.pmod(F.hash("set_id"), "parts").alias("part"), F.lit(1).alias("turn"), "set_id", F.lit(0).cast("long").alias("component"))
    known = members.join(parts, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("turn"), "set_id", "component")
    rows = known.unionByName(asked).join(texts, "set_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, names, components, sets, index = None, [], [], [], None
        for batch in batches:
            links = []
            for block, part, turn, name, component, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place != (block, part):
                    place, names, components, sets, index = (block, part), [], [], [], None
                own = shingle_set(text, shingle)
                if turn == 0:
                    names.append(name)
                    components.append(component)
                    sets.append(own)
                    continue
                if index is None:
                    index = _Index(sets)
                one_each = {components[i]: names[i] for i in index.similar(own, percent)}
                links += [{"a": name, "b": other} for other in one_each.values() if other != name]
                if len(one_each) > 1:
                    joined = min(one_each)
                    components = [joined if c in one_each else c for c in components]
            yield pa.RecordBatch.from_pylist(links, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    ordered = rows.repartition("block", "part").sortWithinPartitions("block", "part", "turn")
    return ordered.select("block", "part", "turn", "set_id", "component", F.col("text").cast("binary")).mapInArrow(run, "a long, b long")


class _Index:
    """Sets that are looked up by what they hold."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        held = np.concatenate(sets)
        order = np.argsort(held, kind="stable")
        self.held, self.owners = held[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def similar(self, own: np.ndarray, percent: int) -> list[int]:
        """The sets that have ``percent`` of the union with ``own`` in common."""
        first, last = np.searchsorted(self.held, own), np.searchsorted(self.held, own, side="right")
        lengths = last - first
        places = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(self.owners[places], minlength=len(self.sizes))
        union = self.sizes + len(own) - common
        return np.flatnonzero(100 * common >= percent * union).tolist()


def _blocks(size: Column) -> Column:
    return F.ceil(size / BLOCK).cast("int")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate group of every row of ``docs``.

    Documents are linked if their sets of ``shingle``-word shingles have at
    least ``percent`` (80 or more) of their union in common. Returns ``id_col``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept``, whether that is the row's own id. Texts that are NULL or without
    words are linked with nothing. Repeated rows stay repeated, with one group;
    rows with a NULL id take part and are named by the smallest other id of
    their group, NULL if there is none. Other columns are ignored.
    """
    described = store(_described(docs, shingle, id_col, text_col))
    classes = described.where("set_id is not null").groupBy("set_id")
    classes = store(classes.agg(F.min(id_col).alias("first_id"), F.first("signature").alias("signature")))
    sets = store(_postings(classes))
    texts = store(described.join(sets, "set_id", "left_semi").groupBy("set_id").agg(F.first("text").alias("text")))

    led = store(_leaders(sets))
    leaders = led.select("block", F.col("block").alias("set_id"), F.col("block").alias("component")).distinct()
    links = store(_confirmed(led, leaders, texts, shingle, percent))

    # Sets with the same confirmed leader are one group.
    groups = sets.join(links.select(F.col("a").alias("set_id"), "b"), "set_id", "left").select("set_id", F.coalesce("b", "set_id").alias("component"))
    groups = store(groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component"))
    met = _groups_met(_posted(sets.join(groups, "set_id"), "component", "size"))
    met = met.select("set_id", "met", F.explode(F.sequence(F.lit(0), _blocks(F.col("met_size")) - 1)).alias("number"))
    members = groups.select(F.xxhash64("component", F.pmod(F.hash("set_id"), _blocks(F.col("size")))).alias("block"), "set_id", "component")
    probes = store(met.select(F.xxhash64("met", "number").alias("block"), "set_id"))
    links = store(_confirmed(probes, members, texts, shingle, percent).unionByName(links))

    attached = links.join(groups.select(F.col("set_id").alias("b"), "component"), "b").groupBy(F.col("a").alias("set_id")).agg(F.min("component").alias("attached"))
    singles = store(sets.join(groups.where("size = 1").select("set_id"), "set_id").join(attached, "set_id", "left"))
    families = store(_families(singles, led, sets))
    pairs = store(_singles_met(singles.join(families, "set_id", "left_anti")))
    partners = pairs.select("block", F.col("block").alias("set_id"), F.col("block").alias("component")).distinct()
    members = families.select(F.xxhash64("family", "number").alias("block"), "set_id", F.col("set_id").alias("component"))
    probes = store(_families_met(singles, families).unionByName(pairs))
    last = _confirmed(probes, members.unionByName(partners), texts, shingle, percent)

    groups = connected_components(store(last.unionByName(links)))
    named = store(classes.join(groups, F.col("set_id") == F.col("node"), "left").select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = store(named.join(smallest, "component").select("set_id", "component_id"))
    found = described.select(id_col, "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col(id_col)).otherwise(F.col("component_id"))
    return found.select(id_col, "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col(id_col)).alias("kept"))
