"""URL filtering by pattern rules, in built-in functions only.

A rule is a regular expression over host and path. Running every rule on every
URL does not scale with the rules, so each is indexed under the one of its
literal tokens that is rarest among the URLs. The tokens of a URL fetch the few
rules that can fit, and only those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.sizing import broadcast_if_small
from ledgerlens.llm.common import ascii_lower, store


class Rule(NamedTuple):
    """``pattern`` must match host and path together; ``tokens`` are whole
    alphanumeric tokens, in lower case, of everything that it matches."""

    name: str
    verdict: str
    pattern: str
    tokens: list[str]
    weight: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with its subdomains and a path prefix, like ``example.org/docs/``.

    Longer rules outweigh shorter ones, and all of them outweigh word rules.
    """
    host, slash, path = site.partition("/")
    tokens = re.findall(r"[a-z0-9]+", (host + slash + path).lower())
    if re.search(r"[A-Za-z0-9]$", path):
        tokens.pop()  # the URL's token may go on
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{_quoted(host)}{_quoted(slash + path)}", tokens, 1000 + len(site))


def word_rule(verdict: str, label: str) -> Rule:
    """A rule for every host with ``label`` as one of its labels, like ``free-bets``."""
    return Rule(label, verdict, rf"^(?:[^/]*\.)?{_quoted(label)}(?:\.|/|$)", re.findall(r"[a-z0-9]+", label), len(label))


def topic_rules(topic: str, phrase: str) -> list[Rule]:
    """Rules that block ``phrase`` and its plural, written as one word or with separators.

    A single word counts in the host only, because pages about a topic have it
    in their path too; several words count in host and path. Both must stand
    between characters that are no letters or digits. These rules decide where
    no other does.
    """
    start = r"(?:^|[^a-z0-9])" if " " in phrase else r"^(?:[^/]*[^a-z0-9/])?"
    rules = []
    for form in dict.fromkeys(f"{text}{end}" for text in (phrase, phrase.replace(" ", "")) for end in ("", "s")):
        tokens = form.split()
        rules.append(Rule(f"{topic}: {form}", "block", rf"(?i){start}{'[^a-z0-9/]+'.join(tokens)}(?:[^a-z0-9]|$)", tokens, 1))
    return rules


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


# Hosts that sell, bet, track or spam.
BLOCKED_LABELS = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")
# What such hosts and pages call themselves, by topic.
BLOCKED_TOPICS = {
    "betting": (
        "casino", "sportsbook", "bookmaker", "betting", "gambling", "jackpot", "roulette", "poker", "free bet", "free spin", "bet now", "online casino",
        "casino bonus", "casino win", "sports bet", "sports betting", "slot machine", "online slot", "online poker", "betting tip",
    ),
    "pharmacy": (
        "viagra", "cialis", "levitra", "tramadol", "xanax", "cheap pill", "cheap med", "cheap drug", "diet pill", "buy pill", "buy med", "buy viagra",
        "buy cialis", "online pharmacy", "cheap viagra", "cheap cialis", "no prescription", "pill shop",
    ),
    "adult": (
        "porn", "porno", "xxx", "hentai", "nsfw", "camgirl", "adult x", "adult xxx", "adult video", "adult cam", "adult dating", "adult chat",
        "free porn", "live sex", "sex cam", "sex chat", "sex video", "sex tape",
    ),
    "tracking": (
        "adserver", "doubleclick", "ad track", "ads track", "ad tracker", "ads tracker", "ad tracking", "ad server", "ads server", "ad click",
        "ads click", "click track", "click tracker", "click tracking", "tracking pixel", "pixel track", "pixel tracker",
    ),
    "spam": (
        "linkfarm", "spam farm", "link farm", "content farm", "buy backlink", "cheap backlink", "buy follower", "free follower", "buy like",
        "payday loan", "get rich quick", "free iphone", "free gift card", "work from home job",
    ),
}


def host_of(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end; A-Z in lower case."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(target: Column) -> Column:
    return F.array_distinct(F.split(ascii_lower(target), r"[^a-z0-9]+"))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The fitting rule with the largest weight decides, the first by name among
    equals; without one ``rule`` is NULL and the verdict is ``default``. NULL
    URLs and those without ``://`` have an empty host and path. Repeated rows
    stay; input columns with the names of the results are replaced.
    """
    spark = pages.sparkSession
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    targets = store(judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")))
    tokens = targets.select("host", "path", "n", F.explode(_tokens(F.concat("host", "path"))).alias("token"))

    schema = "name string, verdict string, pattern string, tokens array<string>, weight int"
    table = spark.createDataFrame([tuple(r) for r in rules], schema)
    # Rules without a literal token are fetched by the empty one, which every URL gets.
    by_token = table.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    known = broadcast_if_small(by_token.select("token").distinct())
    frequency = tokens.join(known, "token", "left_semi").groupBy("token").agg(F.sum("n").alias("urls"))
    rarest = F.min_by(F.struct("token", "pattern"), F.struct(F.coalesce("urls", F.lit(0)), "token"))
    index = by_token.join(frequency, "token", "left").groupBy("name", "verdict", "weight").agg(rarest.alias("at"))
    index = store(index.select("name", "verdict", "weight", "at.token", "at.pattern"))

    asked = tokens.unionByName(targets.select("host", "path", "n", F.lit("").alias("token"))).distinct()
    fitting = asked.join(broadcast_if_small(index), "token").where(F.expr("concat(host, path) rlike pattern"))
    best = F.min_by(F.struct("name", "verdict"), F.struct(-F.col("weight"), "name"))
    verdicts = store(fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*"))
    found = judged.join(broadcast_if_small(verdicts), ["host", "path"], "left")
    return found.withColumns({"rule": F.col("name"), "verdict": F.coalesce("verdict", F.lit(default))}).drop("name")
