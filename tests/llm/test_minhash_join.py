"""Groups of documents with nearly equal shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.llm import minhash_join


def shingles(text: str | None, size: int) -> frozenset[str]:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups_of(texts: list[str | None], size: int, percent: int) -> list[int]:
    """For each text, the first one that links lead to."""
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def near_copies(made: random.Random) -> list[str]:
    """Texts with few and with many changes to each other, some around one common passage."""
    vocabulary = ["".join(made.choices("abcdefghijk", k=6)) for _ in range(4000)]
    notice, texts = made.choices(vocabulary, k=40), []
    for copies in [60, 25, *range(1, 9)]:
        base = made.choices(vocabulary, k=made.choice([30, 120, 300]))
        texts.append(" ".join(base))
        for _ in range(copies):
            copy = list(base)
            for _ in range(made.randint(0, len(base) // 25)):
                copy[made.randrange(len(copy))] = made.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join([*made.choices(vocabulary, k=20), *notice, *made.choices(vocabulary, k=20)]) for _ in range(60)]
    made.shuffle(texts)
    return texts


def test_groups_are_those_of_all_pairs(spark, monkeypatch):
    texts = near_copies(random.Random(4))
    expected = groups_of(texts, 4, 80)
    assert 20 < len(set(expected)) < len(texts) - 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)

    def found() -> list[int]:
        return [r["component_id"] for r in minhash_join.near_duplicate_groups(docs, 4).orderBy("doc_id").collect()]

    assert found() == expected
    # The same if groups are split into small blocks and parts.
    for name, value in {"BLOCK": 5, "PART": 7}.items():
        monkeypatch.setattr(minhash_join, name, value)
    assert found() == expected


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, f"{text.upper()} more", 2), (9, "two Words", 3), (4, "TWO\twords", 4), (7, None, 5), (6, "", 6), (8, " ", 7), (5, text, 1), (None, text, 8), (None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int")
    found = sorted(map(tuple, minhash_join.near_duplicate_groups(docs).collect()), key=str)
    expected = [(5, 296, 3, False), (3, 297, 3, True), (9, 1, 4, False), (4, 1, 4, True), (7, 0, 7, True), (6, 0, 6, True), (8, 0, 8, True), (5, 296, 3, False), (None, 296, 3, False), (None, 0, None, True)]
    assert found == sorted(expected, key=str)
    assert minhash_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_links_between_sets_of_different_groups(spark, monkeypatch):
    """Each made-up story has two groups and two texts between them that are linked with one group each, and with each other."""
    made, texts = random.Random(2), []
    for story in range(60):
        told = [f"story{story}word{i}" for i in range(260)]
        places = [0, 1, 2, made.randint(19, 20), made.randint(38, 40), 58, 59, 60]
        texts += [" ".join(told[place : place + 200]) for place in places]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)

    def any_partner(sets):
        posted = minhash_join._posted(sets)
        met = posted.join(posted.select("posting", F.col("set_id").alias("block")), "posting").where("set_id <> block")
        return met.groupBy("set_id").agg(F.min_by("block", F.xxhash64("set_id", "block")).alias("block"))

    # Groups don't depend on which sets lead.
    monkeypatch.setattr(minhash_join, "_leaders", any_partner)
    found = [r["component_id"] for r in minhash_join.near_duplicate_groups(docs, 4).orderBy("doc_id").collect()]
    assert found == [i - i % 8 for i in range(len(texts))]


def test_alike_but_unlinked_texts_are_compared_in_blocks(spark, monkeypatch):
    """Made-up texts that share two thirds of their shingles: their pairs are not listed, and the few links are found."""
    made = random.Random(5)
    common = [f"common{i}" for i in range(160)]
    texts = [" ".join([*common, *(f"own{n}x{i}" for i in range(30))]) for n in range(150)]
    for n in range(0, 150, 10):
        texts[n + 3] = texts[n].replace(f"own{n}x{made.randint(4, 26)}", "changed")
    listed = []
    compare = minhash_join._confirmed
    monkeypatch.setattr(minhash_join, "_confirmed", lambda probes, *rest: listed.append(probes.count()) or compare(probes, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = [r["component_id"] for r in minhash_join.near_duplicate_groups(docs, 4).orderBy("doc_id").collect()]
    assert found == groups_of(texts, 4, 80)
    assert sum(listed) < 10 * len(texts)
