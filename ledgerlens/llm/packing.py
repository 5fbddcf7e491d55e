"""Packing of tokenised documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: document ends are placed
longest first, each into the open pack with the most room, and all documents of
one length are placed together by updating how many packs have that room.
The plan depends on the histogram alone, which has one entry per length, and is
joined back to the documents by their rank among those of the same length.
Documents are cut where they exceed a sequence, and where the room left in open
packs is enough for all text still to be placed.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlens.llm.common import store

# Room below this many tokens is left as padding, not filled with a cut piece.
LEAST_CUT = 16
# Parts of words whose ids are remembered.
CACHE = 700_000


class Placement(NamedTuple):
    """Pieces of ``size`` tokens with rank ``first`` up to ``last`` (excluded): their tokens
    from ``skip`` on, ``length`` of them, go to the sequences from ``sequence`` on, at ``offset``."""

    size: int
    first: int
    last: int
    skip: int
    length: int
    sequence: int
    offset: int


def plan(histogram: dict[int, int], capacity: int, least_cut: int = LEAST_CUT) -> list[Placement]:
    """Place ``histogram`` (length to count, lengths up to ``capacity``) into sequences."""
    placed: list[Placement] = []
    runs = [(-size, size, 0, 0, count) for size, count in histogram.items() if size and count]
    heapq.heapify(runs)
    packs: list[tuple[int, int, int]] = []  # least used first: tokens used, first sequence, count
    sequences, room = 0, 0
    left = sum(size * count for size, count in histogram.items())

    def put(used: int, first: int, count: int) -> None:
        nonlocal room
        if used < capacity:
            heapq.heappush(packs, (used, first, count))
            room += (capacity - used) * count if capacity - used >= least_cut else 0

    while runs:
        length, size, skip, rank, count = heapq.heappop(runs)
        length = -length
        used, first, free = packs[0] if packs else (capacity, 0, 0)
        space = capacity - used
        cut = space < length and space >= least_cut and room >= left
        if space >= length or cut:
            heapq.heappop(packs)
            n, part = min(count, free), min(space, length)
            room -= space * free if space >= least_cut else 0
            if free > n:
                put(used, first + n, free - n)
        else:
            n, part, used, first = min(count, max(1, (left - room) // capacity)), length, 0, sequences
            sequences += n
        put(used + part, first, n)
        placed.append(Placement(size, rank, rank + n, skip, part, first, used))
        left -= part * n
        if part < length:
            heapq.heappush(runs, (part - length, size, skip + part, rank, n))
        if n < count:
            heapq.heappush(runs, (-length, size, skip, rank + n, count - n))
    return placed


# The case of a sigma or dotted I depends on its neighbours, control strings are kept
# whole, and the other signs are white space to Python alone.
_CONTEXTUAL = ("Σ", "İ", "<|", "\x1c", "\x1d", "\x1e", "\x1f", "\x85")
_SIGN_BEFORE_STOP = re.compile(r"[.,](?<=[^\w\s].|_.)")
# What a tokenizer must do before its model is used, so that parts of a text can be encoded one by one.
_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
_SPLIT = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


def parts(text: str) -> list[str]:
    """Cut a text at white space, and before a comma or full stop that ends a word.

    The tokenizer cuts there too, and words return more often without them.
    Texts in which such a cut or the case of a letter depends on what is around
    are only cut at ASCII white space.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
    if any(c in text for c in _CONTEXTUAL):
        return [w.decode() for w in text.encode("utf-8", "replace").split()]
    text = text.lower()
    if not _SIGN_BEFORE_STOP.search(text):
        text = text.replace(", ", " , ").replace(". ", " . ").replace(".\n", " .\n")
    return text.split()


class Encoder(dict):
    """The ids of parts of texts as little-endian numbers; each new part is encoded when it is first looked up.

    Only tokenizers that lower-case, drop white space and keep letters, digits
    and signs apart encode parts like whole texts. Others get whole texts.
    """

    def __init__(self, definition: str, kind: str) -> None:
        super().__init__()
        self.tokenizer, self.kind = Tokenizer.from_str(definition), kind
        self.spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        stated = json.loads(definition)
        steps = (stated["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.by_parts = stated["normalizer"] == _NORMALIZER and steps[0].get("pattern") == _SPLIT and steps[1:] == [byte_level]

    def __missing__(self, part: str) -> bytes:
        if part.isalpha() and part.islower() and unicodedata.is_normalized("NFC", part):
            # Letters alone are one word of the model, which takes them spelled in bytes.
            spelled = part if part.isascii() else self.spelling.pre_tokenize_str(part)[0][0]
            ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        found = self[part] = np.array(ids, self.kind).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not self.by_parts:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        if len(self) > CACHE:
            self.clear()
        return b"".join(map(self.__getitem__, parts(text)))


@lru_cache(maxsize=1)
def _encoder(definition: str, kind: str) -> Encoder:
    """One encoder per Python worker, so tasks find the parts of earlier ones."""
    return Encoder(definition, kind)


def tokenise(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, ids)`` per row: the ids as little-endian numbers of two bytes, or four
    if the vocabulary needs them, with ``end_id`` after each document.

    ``tokenizer`` is the tokenizer's definition as JSON text.
    """
    kind = _kind(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer, kind), np.array([end_id], kind).tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                ids = [encoder.encode(t or "") + end for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[id_col, "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, ids binary")


def _kind(tokenizer: str) -> str:
    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every token of ``docs`` in exactly one piece of one sequence.

    Returns one row per piece: ``id_col``, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids``, the piece's token ids as little-endian 32-bit
    numbers. NULL and empty texts consist of ``end_id`` alone. Repeated rows
    and rows with a NULL id are packed like any other; other columns are not
    returned. An empty table gives no pieces.
    """
    width = int(_kind(tokenizer)[-1])
    tokens = store(tokenise(docs, tokenizer, end_id, id_col, text_col).withColumn("key", F.monotonically_increasing_id()))
    sizes = tokens.select("key", (F.octet_length("ids") / width).cast("long").alias("doc_tokens"))
    last = F.floor((F.col("doc_tokens") - 1) / capacity)
    pieces = sizes.select("key", "doc_tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    pieces = store(
        # The upper bits of the key name the task that wrote the row.
        pieces.withColumns({"start": F.col("piece") * capacity, "task": F.shiftright("key", 33)}).withColumn(
            "size", F.least(F.lit(capacity).cast("long"), F.col("doc_tokens") - F.col("start"))
        )
    )
    # Ranks are counted within each task's rows, and those of the tasks before are added.
    counts = pieces.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = store(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    placed = docs.sparkSession.createDataFrame(
        [tuple(p) for p in plan(histogram, capacity)], "size long, first long, last long, skip long, length long, sequence long, offset long"
    )
    own = F.row_number().over(Window.partitionBy("size", "task").orderBy("key", "start")) - 1
    ranked = pieces.withColumn("own", own).join(counts.drop("n"), ["size", "task"]).withColumn("rank", F.col("own") + F.col("before"))
    # The plan is bounded by the number of lengths, not by the documents.
    fits = (ranked["size"] == placed["size"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    cuts = ranked.join(F.broadcast(placed), fits).groupBy("key").agg(
        F.collect_list(
            F.struct((F.col("start") + F.col("skip")).alias("start"), "length", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
        ).alias("pieces")
    )
    return _slices(tokens.join(cuts, "key").select(id_col, "ids", "pieces"), id_col, width)


def _slices(joined: DataFrame, id_col: str, width: int) -> DataFrame:
    names = ["start", "length", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows, flat = batch.column(2).value_parent_indices(), batch.column(2).flatten()
                columns = {name: flat.field(name).to_numpy() for name in names}
                ids = [np.frombuffer(i.as_buffer(), f"<u{width}") for i in batch.column(1)]
                owner = rows.to_numpy()
                cut = [ids[r][a : a + n].astype("<u4").tobytes() for r, a, n in zip(owner, columns["start"], columns["length"], strict=True)]
                totals = np.array([len(i) for i in ids], np.int64)[owner]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), *(pa.array(columns[n]) for n in names), pa.array(totals), pa.array(cut, pa.binary())],
                    names=[id_col, *names, "doc_tokens", "ids"],
                )

    id_type = joined.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start long, length long, sequence_id long, offset long, doc_tokens long, ids binary"
    return joined.mapInArrow(run, schema)
