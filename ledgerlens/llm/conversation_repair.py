"""Cheapest repair of conversations whose turns are lost, doubled, cut short or mislabelled.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn, or nothing. Each turn is kept, given another role or deleted,
and missing turns are inserted. The cheapest edits are found by
iterative-deepening A*: depth-first search that tries the edits in the order of
their initials and gives up where the cost so far and the least cost of the rest
exceed a bound, which rises from round to round. States that failed are
remembered with the cost they were found to need at least. The first way to the
end is the answer: no other costs less, and its initials come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.common import store

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# What a repaired conversation has at its end so far, with the role that comes next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COMPLETE = (NOTHING, ASSISTANT)
# Borders at which the least cost of the rest is estimated; their number doesn't grow with a conversation.
BORDERS = 16
ENDLESS = 1 << 60


def _moves(turns: str, at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at turn ``at`` after ``last``, by initial: with their cost, the turn and the state they lead to.

    ``turns`` has two characters a turn: the initial of its role, and ``b``
    (blank), ``d`` (duplicate), ``t`` (truncated) or ``-``.
    """
    following = USER if NEXT[last] == "user" else ASSISTANT
    role, fault = turns[2 * at : 2 * at + 1], turns[2 * at + 1 : 2 * at + 2]
    if role:
        yield "D", DELETE, at + 1, last
    yield "I", INSERT, at, following
    if role and fault not in "bd":
        more = TRUNCATED if fault == "t" else 0
        if role == NEXT[last][0]:
            yield "K", more, at + 1, following
        elif role == "s" and last == NOTHING:
            yield "K", more, at + 1, SYSTEM
        yield "R", REROLE + more, at + 1, following


def _least_costs(turns: str) -> list[int]:
    """For each turn and state, a cost that the rest needs at least.

    It is exact up to the next border, where any state may follow.
    """
    n = len(turns) // 2
    least = [0 if s in COMPLETE else INSERT if s == USER else 2 * INSERT for s in range(4)]
    costs = [least]
    for at in range(n - 1, -1, -1):
        free = (n - at - 1) % (n // BORDERS + 1) == 0
        after = [min(least)] * 4 if free else least
        least = [min(cost + after[to] for kind, cost, _, to in _moves(turns, at, s) if kind != "I") for s in range(4)]
        least = [min(least[s], INSERT + least[USER if NEXT[s] == "user" else ASSISTANT]) for s in range(4)]
        costs.append(least)
    return [cost for states in reversed(costs) for cost in states]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation; the first in ASCII order among equals.

    The edits are Delete, Insert, Keep and Rerole; see :func:`_moves` for ``turns``.
    """
    n, least = len(turns) // 2, _least_costs(turns)
    while True:
        bound, path = least[NOTHING], []
        # Turn, state, cost left, its edits, and the least cost that was too much.
        stack = [[0, NOTHING, bound, _moves(turns, 0, NOTHING), ENDLESS]]
        while stack:
            at, last, left, moves, lowest = top = stack[-1]
            if at == n and last in COMPLETE:
                return bound - left, "".join(kind for kind, _ in path)
            for kind, cost, to, state in moves:
                needed = cost + least[4 * to + state]
                if needed <= left:
                    path.append((kind, cost))
                    stack.append([to, state, left - cost, _moves(turns, to, state), ENDLESS])
                    break
                lowest = min(lowest, needed)
            else:
                stack.pop()
                least[4 * at + last] = max(least[4 * at + last], lowest)
                if path:
                    stack[-1][4] = min(stack[-1][4], path.pop()[1] + least[4 * at + last])
                continue
            top[4] = lowest


_remembered = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _edits(turns: str) -> dict:
    """The cheapest edits, each with the number of its turn (from 1; none for an insert) and its role (none if kept)."""
    cost, kinds = _remembered(turns) if len(turns) <= 64 else cheapest_edits(turns)
    edits, at, last = [], 0, NOTHING
    for kind in kinds:
        _, _, to, state = next(m for m in _moves(turns, at, last) if m[0] == kind)
        edits.append({"kind": kind, "number": to if to > at else None, "role": NEXT[last] if kind in "IR" else None})
        at, last = to, state
    return {"cost": cost, "edits": edits}


_EDITS = pa.struct([("cost", pa.int64()), ("edits", pa.list_(pa.struct([("kind", pa.string()), ("number", pa.int64()), ("role", pa.string())])))])


def _with_edits(turns: Column) -> Column:
    def run(batch: pa.Array) -> pa.Array:
        return pa.array([_edits(t.as_py()) for t in batch], _EDITS)

    # Stated here because the annotations of this module are read late.
    run.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "cost long, edits array<struct<kind: string, number: long, role: string>>")(turns)


def find_faults(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``number`` in the conversation from 1 and its first ``fault``.

    Faults are ``b`` for a turn without text, ``d`` for one whose role and text
    an earlier turn has too, ``t`` for one that doesn't end in a full stop,
    question or exclamation mark, and ``-`` for none. Turns are ordered by
    ``turn``, NULLs first, then by role and text. NULL roles and texts count as
    empty; rows with a NULL ``conv_id`` are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("number")
    empty = F.lit("")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = turns.withColumn("number", F.row_number().over(order).cast("long")).withColumn("copy", F.row_number().over(seen))
    text = F.rtrim(F.translate("text", "\t\n\v\f\r", " " * 5))
    fault = F.when(text == "", "b").when(F.col("copy") > 1, "d").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    return turns.withColumn("fault", fault).drop("copy")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in ``turns``, rows of :func:`find_faults`.

    Returns ``conv_id``; ``gaps`` (numbers missing between the first and last
    ``turn``); how many turns are ``blank``, ``duplicate`` or ``truncated``;
    ``illegal`` (neighbours whose roles don't follow each other); ``cost``; and
    ``edits``, an array of ``kind``, ``number`` of the turn and new ``role``.
    Roles count by their initial; one without is never kept. Only two
    characters of each turn are gathered, never its text.
    """
    initial = F.left("role", F.lit(1))
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), "fault")
    marks = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", mark.alias("mark")))), lambda m: m["mark"]), "")
    known = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = {name: F.count_if(F.col("fault") == name[0]) for name in ("blank", "duplicate", "truncated")}
    found = turns.groupBy("conv_id").agg(F.coalesce(known, F.lit(0)).alias("gaps"), *(c.alias(n) for n, c in faults.items()), marks.alias("marks"))
    roles = F.regexp_replace("marks", "(.).", "$1")
    # Each second neighbour is looked at from the pair before it.
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    found = found.withColumn("illegal", (F.length(roles) - 1 - legal).cast("long")).withColumn("found", _with_edits(F.col("marks")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "found.cost", "found.edits")


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``number`` from 0 with gaps where turns were deleted, ``role`` and ``text``.

    Inserted turns have an empty text.
    """
    edits = repairs.select(F.col("conv_id").alias("conv"), F.posexplode("edits").alias("place", "edit")).where("edit.kind <> 'D'")
    same = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("edit.number") == F.col("number"))
    joined = edits.join(turns.select("conv_id", "number", "role", "text"), same, "left")
    return joined.select(
        F.col("conv").alias("conv_id"),
        F.col("place").alias("number"),
        F.coalesce("edit.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repairs of all conversations, see :func:`plan_repairs`, and their repaired turns, see :func:`apply_repairs`.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    """
    turns = store(find_faults(conversations))
    repairs = store(plan_repairs(turns))
    return repairs, apply_repairs(turns, repairs)


def digest(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` over ``role:text`` of every conversation's turns by ``number``, a newline between them.

    The sorted turns are read as a stream, so a long conversation is never held as a whole.
    """
    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        done.append({"conv_id": current, "sha256": state.hexdigest()})
                    current, state = conv, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": state.hexdigest()}], schema=schema)

    lines = turns.select("conv_id", "number", F.concat("role", F.lit(":"), "text").alias("line")).repartition("conv_id")
    return lines.sortWithinPartitions("conv_id", "number").select("conv_id", "line").mapInArrow(run, f"conv_id {kind.simpleString()}, sha256 string")
