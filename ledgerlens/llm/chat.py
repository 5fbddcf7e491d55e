"""Reply trees formatted as chat conversations for training.

Messages point to the message they answer. Self-joins that double their reach
each round give every message the root it hangs on, the depth and the total
score of the path above it, so deep trees take few rounds. The paths from the
root to each leaf are ranked by score, and as many as asked for become one
conversation each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.common import store

# The control strings of the template.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"turn\|>|text\|>|end\|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one more backslash after ``<|``."""
    return F.regexp_replace(text, rf"<\|(\\*)(?={_CONTROL})", r"<|$1\\")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(rf"<\|\\(\\*)(?={_CONTROL})", r"<|\1", text)


def best_paths(messages: DataFrame, paths: int | None = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of every tree, with ``depth`` from 0.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``
    (NULL for a root) and ``score``. Returns ``tree``, ``path`` (the leaf that
    the path leads to), ``message`` and ``depth``, for at most ``paths`` paths
    of a tree, or all of them for None. The path with the highest total score
    comes first, the longer one among equals, then that with the smallest leaf.
    Where a tree has several roots, they compete. Messages whose ancestors are missing
    or form a circle hang on no root and are left out. NULL scores count as 0.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    # up: the ancestor 1, 2, 4 ... steps above, NULL beyond the root.
    reach = store(messages.select("tree", "message", F.col("parent").alias("up"), score.alias("total"), F.lit(1).cast("long").alias("length")))
    reaches, total = [reach], reach.count()
    while reach.where("up is not null").count() and len(reaches) <= total.bit_length():
        above = reach.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("steps"))
        # Messages that have reached their root are done.
        reach = store(
            reach.where("up is not null").join(above, ["tree", "up"], "left").select(
                "tree",
                "message",
                # Below a missing message this stays as it is and never becomes NULL.
                F.when(F.col("steps").isNull(), F.col("up")).otherwise(F.col("next")).alias("up"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("length") + F.coalesce("steps", F.lit(0))).alias("length"),
            ).unionByName(reach.where("up is null"))
        )
        reaches.append(reach)
    parents = messages.where("parent is not null").select("tree", F.col("parent").alias("message")).distinct()
    rooted = reach.where("up is null")
    leaves = store(rooted.join(parents, ["tree", "message"], "left_anti").select("tree", F.col("message").alias("path"), "total", "length"))
    # A tree with one leaf is a single path.
    alone = store(leaves.groupBy("tree").agg(F.max("path").alias("path"), F.count(F.lit(1)).alias("leaves")).where("leaves = 1"))
    single = rooted.join(alone, "tree").select("tree", "path", "message", (F.col("length") - 1).alias("depth"))
    chosen = leaves.join(alone, "tree", "left_anti")
    if paths is not None:
        order = Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("length"), "path")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= paths)
    # In the others, every member of the path is a number of steps above the leaf: go there by powers of two.
    path = chosen.select("tree", "path", F.col("path").alias("message"), "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("steps"))
    path = path.withColumn("depth", F.col("length") - 1 - F.col("steps"))
    for power in reversed(range(len(reaches))):
        jump = reaches[power].select("tree", "message", "up")
        moved = F.when(F.col("steps").bitwiseAND(F.lit(1 << power)) > 0, F.col("up")).otherwise(F.col("message"))
        path = path.join(jump, ["tree", "message"]).select("tree", "path", moved.alias("message"), "steps", "depth")
    return single.unionByName(path.select("tree", "path", "message", "depth"))


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Conversations stored by turn as reply trees in which each row answers the one before.

    Adds ``tree``, ``message``, ``parent`` and ``score``. Rows with the same
    turn are ordered by role and text, and NULLs come first; rows without a
    ``conv_id`` are one conversation.
    """
    tree = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "turn", "role", "text", tree.alias("tree")).withColumn("message", F.row_number().over(order).cast("long"))
    return numbered.withColumns({"parent": F.when(F.col("message") > 1, F.col("message") - 1), "score": F.lit(0.0)})


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn ``(role, text)`` as formatted text with the span that counts for the loss.

    Adds ``formatted``, and ``loss_start`` and ``loss_length`` in characters of
    it; only the texts of assistants count. A conversation is the concatenation
    of its turns in order. NULL roles and texts count as empty.
    """
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    return turns.withColumns(
        {
            "formatted": F.concat(head, text, F.lit(END)),
            "loss_start": F.length(head),
            "loss_length": F.when(F.col("role") == "assistant", F.length(text)).otherwise(0),
        }
    )


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, text = formatted.removeprefix(TURN).removesuffix(END).split(TEXT, 1)
    return unescape(role), unescape(text)


def format_trees(messages: DataFrame, paths: int | None = 1) -> DataFrame:
    """The best ``paths`` of every tree as formatted turns, each with its ``depth`` in the conversation.

    ``messages`` has the columns of :func:`best_paths`, ``conv_id``, ``role``
    and ``text``; see there for ``paths`` and ``path``, and :func:`format_turns`
    for the other columns. A conversation is the turns with one ``conv_id`` and ``path``.
    """
    rows = store(messages.select("conv_id", "tree", "message", "parent", "score", "role", "text"))
    chosen = rows.drop("parent", "score").join(best_paths(rows, paths), ["tree", "message"])
    return format_turns(chosen).select("conv_id", "path", "depth", "formatted", "loss_start", "loss_length")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, taken from its formatted turns alone.

    One row per conversation: ``n_turns``, ``turns_sha256`` over role, newline,
    text, newline of each turn, ``loss_chars`` and ``loss_sha256`` of the text
    that counts for the loss, ``formatted_chars`` and ``path``. Turns are sorted and then
    read as a stream, so a long conversation is never held as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**state, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}], schema=result)

        for batch in batches:
            for conv, path, _, text, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or (conv, path) != current:
                    if state is not None:
                        yield closed()
                    current, turns, loss = (conv, path), hashlib.sha256(), hashlib.sha256()
                    state = {"conv_id": conv, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "path": path}
                role, said = parse_turn(text)
                turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                learned = unescape(text[start : start + length])
                loss.update(learned.encode("utf-8", "surrogatepass"))
                state["n_turns"] += 1
                state["loss_chars"] += len(learned)
                state["formatted_chars"] += len(text)
        if state is not None:
            yield closed()

    conv, path_type = formatted.schema["conv_id"].dataType, formatted.schema["path"].dataType
    result = pa.schema(
        [
            ("conv_id", to_arrow_type(conv)),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
            ("path", to_arrow_type(path_type)),
        ]
    )
    names = f"conv_id {conv.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, path {path_type.simpleString()}"
    turns = formatted.select("conv_id", "path", "depth", "formatted", "loss_start", "loss_length")
    ordered = turns.repartition("conv_id", "path").sortWithinPartitions("conv_id", "path", "depth")
    return ordered.mapInArrow(run, names)
