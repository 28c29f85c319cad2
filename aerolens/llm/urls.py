"""URL filtering by listed rules and by association rules mined from the URLs they decide.

Listed rules judge the hosts and paths they name. FP-growth finds which
combinations of URL parts go with which verdict among those URLs, and the
confident combinations judge the URLs that no listed rule fits. Where URLs
have many parts, the same combinations are found size by size.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import written

#: FP-growth lists all combinations of a URL's items, so it mines URLs of so many items at most.
COMBINED = 8
#: A mined rule holds for this share of the labelled URLs, and for this many, at least.
MIN_SUPPORT, MIN_URLS = 0.005, 5
_SETS = "map<string, array<array<string>>>"
_INDEX = "map<string, array<struct<confidence: double, size: int, support: double, verdict: string, parts: array<string>>>>"


class Listed(NamedTuple):
    """A listed rule: it fits ``host`` and its subdomains if the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host up to ``/``, ``?`` or ``#``, and the path up to ``?`` or ``#``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    place = F.split(F.coalesce(rest, F.lit("")), "[?#]", 2)[0]
    host = F.split(place, "/", 2)[0]
    return _lower_ascii(host), F.substring(place, F.length(host) + 1, F.length(place))


def listed_rule(host: Column, path: Column, rules: list[Listed]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def url_parts(host: Column, path: Column) -> Column:
    """All labels of the host and all directories and names of the path, each once."""
    def named(kind: str, text: Column, separator: str) -> Column:
        return F.transform(F.filter(F.split(text, separator), lambda s: s != ""), lambda s: F.concat(F.lit(kind), s))

    return F.array_distinct(F.concat(named("host ", host, r"\."), named("path ", path, "/")))


def part_items(judged: DataFrame, min_urls: float) -> dict[str, int]:
    """Number the parts that ``min_urls`` URLs or more have; parts that always stand together share a number.

    ``judged`` has ``parts`` and ``verdict``. The lower the number, the more
    surely its URLs have one verdict. Rules on one of several parts that always
    stand together hold for each of them, so nothing is lost, and a deep URL
    is only a few items. Only frequent parts reach the driver.
    """
    url = F.xxhash64("parts").cast("decimal(38,0)")
    by_verdict = judged.select(F.explode("parts").alias("part"), "verdict", url.alias("url")).groupBy("part", "verdict")
    counts = by_verdict.agg(F.count("*").alias("n"), F.sum("url").alias("urls")).groupBy("part")
    frequent = counts.agg(F.sum("n").alias("n"), F.max("n").alias("top"), F.sum("urls").alias("urls")).where(F.col("n") >= min_urls)
    together = defaultdict(list)
    for r in frequent.collect():
        together[-r.top / r.n, -r.n, r.urls].append(r.part)
    return {part: i for i, key in enumerate(sorted(together)) for part in together[key]}


def items_of(parts: Column, items: dict[str, int]) -> Column:
    """The numbers of a URL's parts in rising order; parts without a number are left out."""
    lookup = F.from_json(F.lit(json.dumps(items)), "map<string, int>")
    return F.array_sort(F.array_distinct(F.filter(F.transform(parts, lambda p: F.try_element_at(lookup, p)), lambda i: i.isNotNull())))


def _rule(parts: list[str], verdict: str, confidence: float, support: float) -> dict:
    return {"parts": sorted(parts), "verdict": verdict, "confidence": confidence, "support": support, "size": len(parts)}


def _votes(urls: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], Counter]:
    """How many of ``urls`` (``parts``, ``verdict``, ``n``) hold all parts of each set, by verdict."""
    index = defaultdict(list)
    for s in sets:
        index[s[-1]].append(s)
    lookup = F.from_json(F.lit(json.dumps(index)), _SETS)
    met = F.flatten(F.filter(F.transform("parts", lambda p: F.try_element_at(lookup, p)), lambda a: a.isNotNull()))
    held = F.explode(F.filter(met, lambda s: F.size(F.array_except(s, "parts")) == 0))
    votes = defaultdict(Counter)
    for r in urls.select(held.alias("set"), "verdict", "n").groupBy("set", "verdict").agg(F.sum("n").alias("n")).collect():
        votes[tuple(r["set"])][r["verdict"]] = r["n"]
    return votes


def rules_by_size(judged: DataFrame, n: int, least: int, min_confidence: float) -> list[dict]:
    """All rules that hold for ``least`` of the ``n`` URLs and that no part can be taken from without loss.

    Sets of parts are counted size by size. A set grows only while its URLs
    have several verdicts and each of its parts excludes some URL: a larger
    set would otherwise tell no more than a smaller one. So nested folders,
    however deep, make few sets.
    """
    urls = written(judged.groupBy("parts", "verdict").agg(F.count("*").alias("n")), "url-parts")
    sets = [(r[0],) for r in urls.select(F.explode("parts")).distinct().collect()]
    totals, rules = {(): n}, []
    while sets:
        grown = set()
        for s, votes in _votes(urls, sets).items():
            total, top = votes.total(), max(votes.values())
            smaller = [totals[s[:i] + s[i + 1:]] for i in range(len(s))]
            if top < least or (len(s) > 1 and total in smaller):
                continue
            rules += [_rule(list(s), v, k / total, k / n) for v, k in votes.items() if k >= least and k / total >= min_confidence]
            if top < total < n:
                totals[s] = total
                grown.add(s)
        alike = defaultdict(list)
        for s in sorted(grown):
            alike[s[:-1]].append(s[-1])
        pairs = ((*start, a, b) for start, ends in alike.items() for a, b in combinations(ends, 2))
        sets = [s for s in pairs if all(s[:i] + s[i + 1:] in grown for i in range(len(s)))]
    return rules


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_urls: int = MIN_URLS, min_confidence: float = 0.8) -> list[dict]:
    """Confident rules from parts to verdict; ``judged`` has ``parts`` and ``verdict``.

    A rule needs ``min_support`` of the URLs, and ``min_urls`` of them at least.
    It is dropped if fewer of its parts give the same verdict as surely.
    Only frequent combinations reach the driver. If a URL has more than
    COMBINED parts, :func:`rules_by_size` finds the rules.
    """
    n, most = judged.agg(F.count("*"), F.max(F.size("parts"))).first()
    if n < min_urls:
        return []
    support = max(min_support, min_urls / n)
    if most > COMBINED:
        rules = rules_by_size(judged, n, math.ceil(support * n), min_confidence)
    else:
        baskets = judged.select(F.concat("parts", F.array(F.concat(F.lit("= "), "verdict"))).alias("items"))
        model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
        found = model.associationRules.where(F.col("consequent")[0].startswith("= "))
        rules = [_rule(r.antecedent, r.consequent[0][2:], r.confidence, r.support) for r in found.collect()]
    surest: dict[tuple, float] = {(frozenset(r["parts"]), r["verdict"]): r["confidence"] for r in rules}

    def needed(r: dict) -> bool:
        own = frozenset(r["parts"])
        subsets = (frozenset(p for i, p in enumerate(r["parts"]) if bits >> i & 1) for bits in range(1, (1 << len(own)) - 1))
        return all(surest.get((s, r["verdict"]), 0) < r["confidence"] for s in subsets)

    return [r for r in rules if needed(r)]


def mined_verdict(parts: Column, rules: list[dict], default: str) -> Column:
    """Verdict of the most confident rule whose parts are all present, else ``default``.

    An inverted index lists each rule under one of its parts, the one that
    fewest rules have, so a URL meets only rules that share a part with it.
    """
    uses = defaultdict(int)
    for r in rules:
        for p in r["parts"]:
            uses[p] += 1
    index = defaultdict(list)
    for r in rules:
        index[min(r["parts"], key=lambda p: (uses[p], p))].append(r)
    lookup = F.from_json(F.lit(json.dumps(index)), _INDEX)
    met = F.flatten(F.filter(F.transform(parts, lambda p: F.try_element_at(lookup, p)), lambda a: a.isNotNull()))
    best = F.array_max(F.filter(met, lambda r: F.size(F.array_except(r["parts"], parts)) == 0))
    return F.coalesce(best["verdict"], F.lit(default))


def judge_urls(pages: DataFrame, rules: list[Listed], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rule`` is the longest listed rule that fits, or null. Distinct URLs that
    a listed rule decides are the labels to learn from, so a page that is
    repeated counts once. Of equally long listed rules the first one given
    counts. Every part of a URL can decide it, however deep it stands. Null URLs and URLs without ``://`` have an empty
    host and path and get ``default``. Existing columns of these names are
    replaced.
    """
    host, path = host_and_path(F.col(url))
    split = pages.select("*", F.struct(host.alias("host"), path.alias("path")).alias("_at"))
    fit = listed_rule(F.col("_at.host"), F.col("_at.path"), rules)
    labelled = split.select("_at").distinct().select(url_parts(F.col("_at.host"), F.col("_at.path")).alias("parts"), fit["verdict"].alias("verdict"))
    labelled = written(labelled.where("verdict is not null"), "url-labels")
    items = part_items(labelled, max(MIN_URLS, MIN_SUPPORT * labelled.count()))
    mined = mine_rules(labelled.select(items_of(F.col("parts"), items).cast("array<string>").alias("parts"), "verdict"))
    found = items_of(url_parts(F.col("_at.host"), F.col("_at.path")), items).cast("array<string>")
    judged = split.withColumn("_fit", fit).withColumns({
        "host": F.col("_at.host"), "path": F.col("_at.path"), "rule": F.col("_fit.rule"),
        "verdict": F.coalesce("_fit.verdict", mined_verdict(found, mined, default)),
    })
    return judged.drop("_at", "_fit")
