"""Stretches of text that repeat with a period, such as a phrase said over and over.

Equal words at the multiples of a period, the points of a harmonic grid, show
where a run can be. Each such place is extended to both sides by longest common
extensions: how many words from two positions on are the same. For these, only
the suffixes that start at the positions of a difference cover are sorted. Any
two positions reach a pair of covered ones within a few words, which are
compared directly; from there, the smallest common prefix between neighbours in
the sorted order, looked up in a sparse table, tells how far the suffixes agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

# Every difference modulo 13 occurs between two of these.
COVER, CYCLE = (0, 1, 3, 9), 13
# Words that are searched together, and extensions that are looked up together.
BLOCK = 1 << 18

_COVERED = np.isin(np.arange(CYCLE), COVER)
# Steps from two positions, given modulo 13, to covered ones.
_STEPS = np.array([[next(k for k in range(CYCLE) if _COVERED[(a + k) % CYCLE] and _COVERED[(b + k) % CYCLE]) for b in range(CYCLE)] for a in range(CYCLE)])


class Extensions:
    """Longest common extensions in a sequence of numbers whose last one occurs nowhere else."""

    def __init__(self, words: np.ndarray) -> None:
        # No two positions agree past the end.
        self.words = np.concatenate([words, np.arange(-1, -2 * CYCLE - 1, -1) + words.min(initial=0)]).astype(np.int64)
        self.places = np.flatnonzero(np.resize(_COVERED, len(words)))
        self.index = np.cumsum(np.resize(_COVERED, len(self.words))) - 1
        levels = [self._named(self._next_words(self.places))]
        while levels[-1].max(initial=-1) + 1 < len(self.places):
            # Twice as many words: the name of the second half is as many places further on.
            ahead = np.full(len(self.places), -1)
            step = len(COVER) << len(levels) - 1
            ahead[: max(0, len(ahead) - step)] = levels[-1][step:]
            levels.append(np.unique(levels[-1] * (len(ahead) + 1) + ahead + 1, return_inverse=True)[1])
        self.rank = levels[-1]
        self.table = self._sparse(self._common(levels))

    def _next_words(self, at: np.ndarray) -> np.ndarray:
        return self.words[at[:, None] + np.arange(CYCLE)]

    @staticmethod
    def _named(rows: np.ndarray) -> np.ndarray:
        """The same number for equal rows only."""
        whole = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.itemsize * CYCLE))).ravel()
        return np.unique(whole, return_inverse=True)[1]

    def _common(self, levels: list[np.ndarray]) -> np.ndarray:
        """Whole cycles that each sorted suffix shares with the next one."""
        order = np.argsort(self.rank)
        left, right = order[:-1].copy(), order[1:].copy()
        cycles = np.zeros(len(left), np.int64)
        for level in reversed(range(len(levels))):
            inside = np.maximum(left, right) < len(order)
            same = inside & (levels[level][np.where(inside, left, 0)] == levels[level][np.where(inside, right, 0)])
            cycles += same << level
            left += same * (len(COVER) << level)
            right += same * (len(COVER) << level)
        return cycles

    @staticmethod
    def _sparse(values: np.ndarray) -> list[np.ndarray]:
        """Minima of all stretches whose length is a power of two."""
        table = [values]
        while len(table[-1]) > 1 << len(table) - 1:
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _shared_cycles(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whole cycles shared by the suffixes at covered positions."""
        low, high = self.rank[self.index[a]], self.rank[self.index[b]]
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for power in np.unique(level):
            mine = level == power
            found[mine] = np.minimum(self.table[power][low[mine]], self.table[power][high[mine] - (1 << power)])
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; ``a`` and ``b`` differ everywhere."""
        return np.concatenate([np.empty(0, np.int64), *(self._extend(a[i : i + BLOCK], b[i : i + BLOCK]) for i in range(0, len(a), BLOCK))])

    def _extend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = _STEPS[a % CYCLE, b % CYCLE]
        length = self._first_difference(a, b)
        far = np.flatnonzero(length >= steps)
        a, b = a[far] + steps[far], b[far] + steps[far]
        jump = self._shared_cycles(a, b) * CYCLE
        length[far] = steps[far] + jump + self._first_difference(a + jump, b + jump)
        return length

    def _first_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words before the first different one, at most a cycle."""
        same = self._next_words(a) == self._next_words(b)
        return np.where(same.all(axis=1), CYCLE, same.argmin(axis=1))


def _grid(words: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which ``repeats`` words a period apart are equal, in blocks by rising period.

    A run of that many periods holds such words at a multiple of its period.
    """
    found, total = [], 0
    for period in range(1, longest // repeats + 1):
        points = words[::period]
        same = points[1:] == points[:-1]
        hit = same[: len(same) - repeats + 2].copy()
        for i in range(1, repeats - 1):
            hit &= same[i : len(same) - repeats + 2 + i]
        at = np.flatnonzero(hit) * period
        if len(at):
            found.append((at, np.full(len(at), period)))
            total += len(at)
            if total > BLOCK:
                yield tuple(map(np.concatenate, zip(*found, strict=True)))
                found, total = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def find_runs(texts: list[np.ndarray], repeats: int = 4, shortest: int = 6) -> np.ndarray:
    """All runs in ``texts``, sequences of numbers from 0 up, as rows ``(text, start, length, period)``.

    A run is a stretch whose words equal those a period further on, which no
    neighbouring word extends, of ``repeats`` periods or more (2 at least) and
    ``shortest`` words or more. It is listed once, with its smallest period, by
    text, start and period.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    # A different number before and after each text, so no run leaves its text.
    starts = np.cumsum(sizes + 1) - sizes
    words = np.full(sizes.sum() + len(texts) + 1, -1, np.int64)
    borders = np.concatenate([[0], starts + sizes])
    words[borders] = -1 - np.arange(len(borders))
    for start, text in zip(starts.tolist(), texts, strict=True):
        words[start : start + len(text)] = text
    forward = backward = None
    runs = np.empty((0, 3), np.int64)
    for at, period in _grid(words, int(sizes.max(initial=0)), repeats):
        if forward is None:
            forward, backward = Extensions(words), Extensions(words[::-1])
        last = len(words) - 1
        before = backward(last + 1 - at, last + 1 - at - period)
        end = at + period + forward(at, at + period)
        start = at - before
        long = end - start >= np.maximum(shortest, repeats * period)
        runs = np.concatenate([runs, np.stack([start, end, period], axis=1)[long]])
        # The multiples of a period give the same stretch; the smallest comes first.
        runs = runs[np.unique(runs[:, 0] * len(words) + runs[:, 1], return_index=True)[1]]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    found = np.stack([text, runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1) if len(runs) else np.empty((0, 4), np.int64)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` joined, without those that repeat the first period of a run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, runs[:, 1] + runs[:, 2], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """First row and words of successive texts, about :data:`BLOCK` words together."""
    first, split, total = 0, [], 0
    for row, text in enumerate(texts):
        split.append((text.as_py() or b"").split())
        total += len(split[-1])
        if total > BLOCK:
            yield first, split
            first, split, total = row + 1, [], 0
    if split:
        yield first, split


def with_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``runs`` (an
    array of ``start``, ``length`` and ``period`` in words, see
    :func:`find_runs`) and ``collapsed``, the words that are left, joined by one
    space. Words are what ASCII white space separates. NULL and empty texts have
    no words and no runs. Repeated rows and NULL ids are treated like any other,
    and other columns are ignored.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _blocks(batch.column(1).cast(pa.binary())):
                numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
                found = find_runs([np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts], repeats, shortest)
                cuts = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
                own = [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                fields = [pa.array(np.ascontiguousarray(found[:, i])) for i in (1, 2, 3)]
                runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(run_type.value_type)), type=run_type)
                collapsed = pa.array(map(_collapse, texts, own), pa.binary()).cast(pa.string())
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(map(len, texts), pa.int64()), runs, collapsed], schema=schema)

    kind = docs.schema[id_col].dataType
    schema = pa.schema([(id_col, to_arrow_type(kind)), ("n_words", pa.int64()), ("runs", run_type), ("collapsed", pa.string())])
    names = f"`{id_col}` {kind.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(id_col, text_col).mapInArrow(run, names)
