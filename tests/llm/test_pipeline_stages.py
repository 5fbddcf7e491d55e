"""Stages of the corpus pipeline on repeated rows, missing ids and clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, count: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghiklmnorstu", k=made.randint(2, 9))) for _ in range(count))


def test_one_row_of_each_group_stays(spark):
    copied, unnamed, other = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(5, copied), (5, copied), (7, copied.upper()), (None, copied), (None, unnamed), (None, unnamed), (5, other), (8, None), (9, ""), (9, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str) == sorted([(5, copied), (None, unnamed), (5, other), (8, None)], key=str)
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_lengths_follow_the_removed_passages(spark):
    shared, own = prose(4, 80), prose(5, 30)
    docs = spark.createDataFrame([(1, shared, 0), (2, f"{own}\n{shared}", 0), (3, None, 0)], "doc_id long, text string, n_chars int")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()}
    assert found == {1: (shared, len(shared)), 2: (own, len(own)), 3: (None, None)}
