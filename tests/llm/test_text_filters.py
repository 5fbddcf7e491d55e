"""Quality rules, decontamination, URL rules, languages and the quality model, on small invented rows."""

from __future__ import annotations

import collections
import random
import re
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, jobs, language, quality_model, quality_rules, url_rules

DOCS = "doc_id long, text string, source string, extra string"


def prose(seed: int, count: int, letters: str = "abcdefghij") -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices(letters, k=made.randint(2, 7))) for _ in range(count))


def expected_measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = collections.defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    covered = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\v\f")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_direct_count(spark):
    texts = [None, "", " \n\t", "a", "a b c d e", "a a a a a a a", "x y z w v " * 3, "one\ntwo\none\n\n\ntwo", "ä # é$   b", prose(1, 3000) + " " + prose(1, 40)]
    rows = [(i, t, "s", None) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in quality_rules.measure(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text in enumerate(texts):
        got = tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == expected_measures(text), text


def test_bad_host_loses_its_soft_failures_only(spark):
    good = [(i, prose(i, 60), "good", None) for i in range(40)]
    symbols = " ".join(f"{w}#" for w in prose(99, 60).split())
    bad = [(100 + i, f"{symbols} n{i}", "bad", None) for i in range(40)]
    rows = [*good, *bad, (200, prose(200, 60), "bad", None), (201, symbols, "good", None), (202, None, None, None), (202, None, None, None)]
    kept = collections.defaultdict(list)
    for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect():
        kept[r["doc_id"]].append(r["kept"])
    assert all(kept[i] == [True] for i in range(40))
    assert not any(kept[100 + i][0] for i in range(40))
    assert kept[200] == [True] and kept[201] == [True] and kept[202] == [False, False]
    assert quality_rules.judge(spark.createDataFrame([], DOCS)).count() == 0


def test_host_rate_grades_the_soft_rules(spark):
    """Clear junk goes on ordinary hosts too, and a worse host has a stricter limit."""

    def marked(seed: int, symbols: int) -> str:
        return " ".join(w + "#" * (i < symbols) for i, w in enumerate(prose(seed, 100).split()))

    hosts = {"clean": 1, "usual": 10, "worse": 25}  # failing documents of 100
    rows = [(1000 * h + i, marked(1000 * h + i, 15 if i < bad else 0), host, None) for h, (host, bad) in enumerate(hosts.items()) for i in range(100)]
    rows += [(9000 + 10 * h + i, marked(h, n), host, None) for h, host in enumerate(hosts) for i, n in enumerate((0, 15, 50))]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert [[kept[9000 + 10 * h + i] for i in range(3)] for h in range(3)] == [[True, True, True], [True, True, False], [True, False, False]]


def test_items_are_found_inside_long_documents(spark):
    item, other = prose(1, 40, "klmnop"), prose(2, 12, "klmnop")
    words = item.split()
    damaged = " ".join([*words[:20], "changed", *words[21:]])
    half = " ".join(words[:20])
    rows = [
        (1, f"{prose(3, 9000)} {item.upper()} {prose(4, 9000)}", None, None),
        (2, prose(5, 50) + "\n" + damaged, None, None),
        (3, half + " " + prose(6, 50), None, None),
        (4, prose(7, 50), None, None),
        (5, other.replace(" ", ",\n "), None, None),
        (6, None, None, None),
        (7, "", None, None),
        (8, "two words", None, None),
        (None, item, None, None),
    ]
    items = [(10, item), (11, other), (12, item + "!"), (13, None), (14, ""), (15, "Two words"), (None, other)]
    docs, bench = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r["items"] for r in decontaminate.find_contaminated(docs, bench).collect()}
    # One changed word breaks 5 of 36 shingles: 86% remain.
    assert found == {1: [10, 12], 2: [10, 12], 5: [11], 8: [15]}
    assert sorted(r["doc_id"] or 0 for r in decontaminate.without_contaminated(docs, bench).collect()) == [0, 3, 4, 6, 7]
    assert decontaminate.find_contaminated(docs.limit(0), bench).count() == 0
    assert decontaminate.find_contaminated(docs, bench.limit(0)).count() == 0


def test_findings_are_those_of_all_pairs(spark):
    """Documents made of damaged parts of items, and one that holds every item."""
    made = random.Random(12)
    items = [(i, prose(100 + i, made.choice([3, 6, 12, 30, 60]))) for i in range(60)]
    docs = []
    for d in range(150):
        words = made.choice(items)[1].split()
        for _ in range(made.randint(0, 3)):
            words[made.randrange(len(words))] = "changed"
        docs.append((d, f"{prose(d, made.randint(0, 40))} {' '.join(words)} {prose(500 + d, 20)}"))
    docs.append((150, " ".join(text for _, text in items)))

    def cut(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    sets = {i: cut(text) for i, text in items}
    expected = {(d, i): len(own & cut(text)) for d, text in docs for i, own in sets.items() if len(own & cut(text)) >= 0.8 * len(own) - 1e-9}
    found = decontaminate.find_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], i): r["n_found"] for r in found.collect() for i in r["items"]} == expected


def test_sketches_miss_no_contained_item(spark):
    """Any document with enough shingles of an item has one of its sketch."""
    sizes = [1, 2, 5, 9, 17, 40, 63, 64, 100]
    items = [(size, sorted(random.Random(size).sample(range(10**9), size))) for size in sizes]
    sketch = collections.defaultdict(int)
    for r in decontaminate.sketches(spark.createDataFrame(items, "group long, shingles array<long>")).collect():
        sketch[r["group"]] += 1
    for size in sizes:
        assert sketch[size] > size - int(np.ceil(0.8 * size - 1e-9))


def test_longest_site_rule_decides(spark):
    sites = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "a.org/x"))
    rules = [url_rules.site_rule(*s) for s in sites] + [url_rules.word_rule("block", "free-bets"), url_rules.Rule("digits", "block", r"/\d{6}$", [], 1)]
    urls = {
        "http://Example.NET/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://m.example.net/EN/1?u=://x": ("m.example.net", "/EN/1", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://b.example.com/de/#a": ("b.example.com", "/de/", "example.com/de/", "block"),
        "http://a.org/xyz": ("a.org", "/xyz", "a.org/x", "block"),
        "http://www.free-bets.example.com/en/": ("www.free-bets.example.com", "/en/", "free-bets", "block"),
        "http://c.com/123456": ("c.com", "/123456", "digits", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept", 1) for u in urls] * 2, "url string, host string, n int")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]], r["url"]


def test_topics_are_blocked_on_any_host(spark, tmp_path):
    # Invented addresses.
    urls = {
        "http://www.casino-wins.example.com/": "betting",
        "http://freebets.example.org/en/1": "betting",
        "https://a.example.info/go/Online_Casino-bonus.html": "betting",
        "http://best-cheap-meds.example.com": "pharmacy",
        "http://shop.example.info/buy-viagra-today/7": "pharmacy",
        "http://my-xxx.example.com/a": "adult",
        "http://adult-videos.example.com/a": "adult",
        "http://eu.adserver7.adserver.example.com/p": "tracking",
        "http://news.example.info/click-tracker/1": "tracking",
        "http://linkfarm.example.com/": "spam",
        "http://adult-education.example.com/courses": None,
        "http://encyclopedia.example.info/wiki/Casino": None,
        "http://health.example.info/prescription/pills": None,
        "http://essex.example.com/track/ads": None,
        "http://pokerton.example.com/free/bets": None,
        "http://casino.example.net/en/1": None,
    }
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: r for r in jobs.page_url_verdicts(spark, str(tmp_path)).collect()}
    for i, (url, topic) in enumerate(urls.items()):
        assert (found[i]["verdict"], (found[i]["label"] or "").split(":")[0]) == ("block" if topic else "allow", topic or ""), url


def test_languages_by_their_letters(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "hijkl"}
    rows = [(lang, prose(i, 50, own)) for lang, own in letters.items() for i in range(20)] + [(None, "zzz"), ("aa", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    assert profiles.languages == sorted(letters)
    fresh = [(i, prose(1000 + i, 40, own).upper(), lang) for i, (lang, own) in enumerate(letters.items())] + [(7, None, "und"), (8, "12 !?", "und")]
    found = language.identify_languages(spark.createDataFrame(fresh, "doc_id long, text string, score string"), profiles).collect()
    truth = {i: lang for i, _, lang in fresh}
    assert all(r["lang_pred"] == truth[r["doc_id"]] and 0 <= r["score"] <= 1 for r in found) and len(found) == 5
    empty = language.learn_profiles(spark.createDataFrame([], "lang string, text string"))
    assert language.identify("any text", empty) == ("und", 0.0)


def test_ngram_counts_cover_all_rows(spark):
    rows = [("aa", "ab ab"), ("aa", "Ab"), ("bb", "ab")]
    counts = {(r["lang"], r["gram"]): r["n"] for r in language.count_ngrams(spark.createDataFrame(rows, "lang string, text string")).collect()}
    assert counts["aa", ord("a") + 1] == 3 and counts["bb", ord("a") + 1] == 1


def test_pair_interactions_equal_the_sum_over_pairs():
    made = np.random.default_rng(1)
    x, w, v = made.normal(size=(3, 6)), made.normal(size=6), made.normal(size=(6, 2))
    direct = [0.5 + row @ w + sum(v[i] @ v[j] * row[i] * row[j] for i in range(6) for j in range(i)) for row in x]
    assert np.allclose(quality_model._raw(x, 0.5, w, v)[0], direct)


def test_model_separates_held_out_rows(spark):
    docs = [(i, prose(i, 40) if i % 3 else " | ".join(prose(i, 40).upper().split()), "x") for i in range(400)] + [(1000, None, "x"), (1001, "", "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, float(i % 3 > 0)) for i in range(400)] + [(5, None), (None, 1.0)], "doc_id long, quality double")
    machine = quality_model.learn(docs, labels, F.col("doc_id") % 5 != 0)
    found = {r["doc_id"]: r["score"] for r in quality_model.with_score(docs, machine).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(0, 400, 5))
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 402
    nothing = quality_model.learn(docs, labels.limit(0), F.lit(True))
    assert quality_model.with_score(docs, nothing).agg(F.max("score")).first()[0] == pytest.approx(0.5, abs=0.3)
