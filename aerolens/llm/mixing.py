"""Mixing overlapping sources to target weights by a minimum-cost flow.

Documents are summed by membership pattern (the set of sources they belong
to), the words of each pattern are routed to source quotas at the least
repetition, and whole documents are then selected in a seeded order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import written

BIN_BITS = 10


def fill_targets(sizes: dict, weights: dict, total: float, max_repeats: int) -> dict:
    """Share ``total`` by weight; a source stops at ``max_repeats`` times its size and the rest is shared anew."""
    targets, free, left = {}, dict(weights), total
    while free:
        unit = left / sum(free.values())
        full = [s for s, w in free.items() if w * unit > max_repeats * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in free.items()}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
            del free[s]
    return targets


def route(supply: dict[tuple, int], quotas: dict, max_repeats: int) -> dict[tuple, int]:
    """Words to take from each pattern so that quotas fill at the least repetition cost.

    Reading a pattern's words for the k-th time costs k - 1 a word, so the
    network gets one more copy of every pattern's capacity only when the
    copies before it cannot be routed any further. Every augmenting path is
    then a cheapest one, and the flow has minimum cost.
    """
    flow: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in supply}
    spare, need = dict.fromkeys(supply, 0), dict(quotas)
    readers: dict = {}
    for p in supply:
        for s in p:
            readers.setdefault(s, []).append(p)
    for _ in range(max_repeats):
        for p in supply:
            spare[p] += supply[p]
        for start in supply:
            while spare[start] > 0 and (path := _augmenting(start, flow, readers, need)):
                pushed = min(spare[start], need[path[-1]], *(flow[p][s] for s, p in zip(path[1::2], path[2::2])))
                for p, s in zip(path[::2], path[1::2]):
                    flow[p][s] += pushed
                for s, p in zip(path[1::2], path[2::2]):
                    flow[p][s] -= pushed
                spare[start] -= pushed
                need[path[-1]] -= pushed
    return {p: sum(by.values()) for p, by in flow.items()}


def _augmenting(start: tuple, flow: dict, readers: dict, need: dict) -> list:
    """Shortest path pattern, source, pattern, ..., source that ends at a source with an open quota."""
    came, queue = {("p", start): None}, deque([("p", start)])
    while queue:
        node = queue.popleft()
        kind, name = node
        if kind == "s" and need.get(name, 0) > 0:
            path = []
            while node:
                path.append(node[1])
                node = came[node]
            return path[::-1]
        onward = [("s", s) for s in name] if kind == "p" else [("p", p) for p in readers[name] if flow[p][name] > 0]
        for nxt in onward:
            if nxt not in came:
                came[nxt] = node
                queue.append(nxt)
    return []


def choose_documents(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per pattern, how often every document is taken and which documents are taken once more.

    ``sized`` has ``pattern``, ``size`` and the seeded order ``turn``;
    ``wanted`` has ``pattern``, ``repeats`` (whole passes over the pattern) and
    ``rest`` (words beyond them). Documents with ``turn`` up to ``last_turn``,
    and the one at ``extra_turn``, are taken once more: the first in the seeded
    order that fit, then the largest one that still fits. Sums of
    2 ** BIN_BITS bins find the place where the rest runs out, so only the
    documents of one bin a pattern are put in order.
    """
    bin_of = F.shiftright("turn", 64 - BIN_BITS)
    bins = sized.groupBy("pattern", bin_of.alias("bin")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("pattern").orderBy("bin")
    bins = bins.withColumn("before", F.sum("words").over(upto) - F.col("words")).join(wanted, "pattern")
    edge = bins.where("before <= rest and rest < before + words").select("pattern", "bin", "before", "rest")
    in_bin = sized.withColumn("bin", bin_of).join(edge, ["pattern", "bin"])
    running = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("turn"))
    cut = in_bin.withColumn("filled", running).groupBy("pattern").agg(
        F.coalesce(F.max(F.when(F.col("filled") <= F.col("rest"), F.col("turn"))), F.min("turn") - 1).alias("last_turn"),
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("filled") <= F.col("rest"), F.col("filled"))), F.first("before"))).alias("gap"),
    )
    fits = (F.col("turn") > F.col("last_turn")) & (F.col("size") <= F.col("gap")) & (F.col("size") > 0)
    extra = sized.join(cut, "pattern").where(fits).groupBy("pattern").agg(F.max(F.struct("size", "turn"))["turn"].alias("extra_turn"))
    return wanted.join(cut.select("pattern", "last_turn"), "pattern", "left").join(extra, "pattern", "left").select(
        "pattern", "repeats", "last_turn", "extra_turn"
    )


def mix_sources(
    docs: DataFrame, sources: str, key: str, text: str = "text", total_share: float = 1.5,
    weights: tuple[float, ...] = (3, 1, 2), max_repeats: int = 2, seed: int = 23,
) -> tuple[DataFrame, DataFrame]:
    """Decide how many times each document enters a mix of its sources.

    ``sources`` names an array column: the sources a document belongs to (a
    null entry is a source of its own; a null or empty array is never taken).
    Sources in order of code points, null last, weigh ``weights`` in turn and
    share ``total_share`` times all words; no source is read more than
    ``max_repeats`` times. Sizes are words between blanks, 0 for null texts.

    Returns two tables: one row per document with ``key``, ``sources``,
    ``size``, ``source_size`` and ``target`` (sums over its sources) and
    ``times``; and the rules by pattern, which :func:`apply_mix` applies to
    documents. Distinct patterns and sources, not documents, reach the driver.
    Rows equal in ``key`` are taken or left together; reruns agree.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(
        docs.select(F.col(key), F.col(sources).alias("sources"), size.alias("size"), _turn(key, seed), _pattern(sources)), "mixing"
    )
    rows = sized.where("size(sources) > 0").groupBy("pattern", "sources").agg(F.sum("size").alias("words")).collect()
    supply: dict[tuple, int] = {}
    names: dict[tuple, str] = {}
    for r in rows:
        p = tuple(sorted(set(r.sources), key=lambda s: (s is None, s or "")))
        supply[p] = supply.get(p, 0) + r.words
        names[p] = r.pattern
    order = sorted({s for p in supply for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in supply.items() if s in p) for s in order}
    targets = fill_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, total_share * sum(supply.values()), max_repeats)
    taken = route(supply, {s: round(t) for s, t in targets.items()}, max_repeats)
    plan = [
        (names[p], taken[p] // max(n, 1), taken[p] % max(n, 1), sum(sizes[s] for s in p), float(sum(targets[s] for s in p)))
        for p, n in supply.items()
    ]
    plan_df = spark.createDataFrame(plan, "pattern string, repeats long, rest long, source_size long, target double")
    rules = written(choose_documents(sized, plan_df.select("pattern", "repeats", "rest")), "mixing-rules")
    per_doc = sized.join(rules, "pattern", "left").join(plan_df.drop("repeats", "rest"), "pattern", "left")
    return per_doc.select(key, "sources", "size", "source_size", "target", _times().alias("times")), rules


def _pattern(sources: str):
    """A text that equal sets of sources share, whatever their order."""
    return F.to_json(F.sort_array(F.array_distinct(F.transform(F.col(sources), lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("")))))).alias("pattern")


def _turn(key: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key)).alias("turn")


def _times():
    once_more = (F.col("turn") <= F.col("last_turn")) | (F.col("turn") == F.col("extra_turn"))
    return (F.coalesce(F.col("repeats"), F.lit(0)) + F.when(once_more, 1).otherwise(0)).cast("long")


def apply_mix(docs: DataFrame, rules: DataFrame, sources: str, key: str, seed: int = 23) -> DataFrame:
    """Repeat or drop the rows of ``docs`` as ``rules`` say; columns stay as they are."""
    keyed = docs.select(F.struct("*").alias("row"), _turn(key, seed), _pattern(sources))
    copies = keyed.join(rules, "pattern", "left").select("row", F.explode(F.array_repeat(F.lit(1), _times().cast("int"))))
    return copies.select("row.*")
