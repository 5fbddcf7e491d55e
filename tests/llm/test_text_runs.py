"""Periodic runs against a scan of every period."""

from __future__ import annotations

import random

import numpy as np

from ledgerlens.llm import periodic_runs


def scanned(words: list, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, repeats * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_text(made: random.Random) -> list[int]:
    text: list[int] = []
    while made.random() < 0.8:
        text += [made.randrange(made.choice([1, 2, 3, 50])) for _ in range(made.randint(1, 9))] * made.randint(1, 9)
    return text


def test_runs_of_random_texts():
    made = random.Random(1)
    for repeats, shortest in [(4, 6)] * 300 + [(2, 1), (3, 5)] * 100:
        texts = [made_text(made) for _ in range(made.randint(0, 4))]
        found = periodic_runs.find_runs([np.array(t, np.int64) for t in texts], repeats, shortest)
        assert [tuple(r) for r in found.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in scanned(t, repeats, shortest)]


def test_extensions_are_the_number_of_equal_words():
    made = random.Random(2)
    for _ in range(100):
        words = np.array([made.randrange(2) for _ in range(made.randint(1, 40))] * made.randint(1, 5) + [7])
        pairs = [(made.randrange(len(words)), made.randrange(len(words))) for _ in range(50)]
        a, b = np.array([p for p in pairs if p[0] != p[1]], np.int64).reshape(-1, 2).T
        expected = [next(k for k in range(len(words)) if words[i + k] != words[j + k]) if max(i, j) < len(words) - 1 else 0 for i, j in zip(a, b, strict=True)]
        assert periodic_runs.Extensions(words)(a, b).tolist() == expected


def test_repeats_go_and_the_first_period_stays(spark):
    phrase = "the cat sat "
    rows = [
        (1, f"Before\n{phrase * 4} after.", "x"),
        (2, phrase * 3, "x"),
        (3, None, "x"),
        (4, " \n", "x"),
        (5, "no " * 50_000, "x"),
        (None, "ha " * 6, "x"),
        (1, f"Before\n{phrase * 4} after.", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, periodic_runs.with_runs(docs).collect()), key=str)
    first = (1, 14, [(1, 12, 3)], "Before the cat sat after.")
    expected = [first, first, (2, 9, [], "the cat sat the cat sat the cat sat"), (3, 0, [], ""), (4, 0, [], ""), (5, 50_000, [(0, 50_000, 1)], "no"), (None, 6, [(0, 6, 1)], "ha")]
    assert found == sorted(expected, key=str)
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
