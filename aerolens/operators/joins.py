"""Lookup joins that keep the fan-out of repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left equi-join keeping one output row per matching lookup row.

    NULL keys never match. Spark broadcasts the lookup while its size in bytes
    is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond it.
    """
    return facts.join(lookup, on, "left")


def either_key_matches(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[tuple[str, str]],
    payload: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Attach, per fact row, the arrays of lookup rows matching on each key.

    ``keys`` pairs a fact column with a lookup column. For each pair the
    lookup is grouped by its key into an array of payload structs and
    joined on equality, so an OR condition over several keys costs one hash
    probe per key instead of a nested-loop join. Adds one array column per
    key, named ``_m0``, ``_m1``...; a miss is an empty array. Each struct also
    carries the lookup's key columns, prefixed ``_key_``.
    """
    out = facts
    key_fields = [F.col(lk).alias(f"_key_{lk}") for _, lk in keys]
    for i, (fact_col, lk_col) in enumerate(keys):
        grouped = (
            lookup.where(F.col(lk_col).isNotNull())
            .groupBy(F.col(lk_col).alias(f"_k{i}"))
            .agg(F.collect_list(F.struct(*[F.col(c) for c in [id_col, *payload]], *key_fields)).alias(f"_m{i}"))
        )
        arr_type = grouped.schema[f"_m{i}"].dataType
        out = out.join(grouped, F.col(fact_col) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
        out = out.withColumn(f"_m{i}", F.coalesce(F.col(f"_m{i}"), F.array().cast(arr_type)))
    return out


def union_of_matches(keys: Sequence[tuple[str, str]]) -> Column:
    """Lookup rows matched by any key, each once.

    A row found through key ``i`` is kept only if no earlier key matched it,
    which is a plain comparison of its stored key with the fact's, so no
    struct-set union is needed.
    """
    def not_matched_by(earlier: Sequence[tuple[str, str]]):
        def fresh(x: Column) -> Column:
            hit = F.lit(False)
            for fact_col, lk_col in earlier:
                hit = hit | F.coalesce(x[f"_key_{lk_col}"] == F.col(fact_col), F.lit(False))
            return ~hit

        return fresh

    expr = F.col("_m0")
    for i in range(1, len(keys)):
        expr = F.concat(expr, F.filter(F.col(f"_m{i}"), not_matched_by(keys[:i])))
    return expr


def either_key_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[tuple[str, str]],
    payload: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Left join on ``key1 = key1' OR key2 = key2' ...``, one row per matching lookup row.

    A lookup row matching on several keys appears once; a fact row matching
    nothing appears once with NULL lookup columns.
    """
    m = either_key_matches(facts, lookup, keys, payload, id_col)
    exploded = m.withColumn("_match", F.explode_outer(union_of_matches(keys)))
    cols = [c for c in facts.columns]
    return exploded.select(*cols, *[F.col(f"_match.{c}").alias(c) for c in [id_col, *payload]])


def best_key_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[tuple[str, str]],
    kinds: Sequence[str],
    payload: Sequence[str],
    id_col: str,
    order_by: str,
) -> DataFrame:
    """At most one lookup row per fact row, preferring earlier keys.

    Among the rows matched by the first key that matches anything, the one
    with the smallest ``order_by`` (binary order, NULL last), then smallest
    ``id_col`` wins. ``match_kind`` names the key that chose it.
    """
    m = either_key_matches(facts, lookup, keys, payload, id_col)

    def best_of(arr: Column) -> Column:
        keyed = F.transform(
            arr, lambda s: F.struct(s[order_by].isNull().alias("n"), s[order_by].alias("o"), s[id_col].alias("i"), s.alias("row"))
        )
        return F.array_min(keyed)["row"]

    choice = None
    kind = None
    for i, k in enumerate(kinds):
        has = F.size(F.col(f"_m{i}")) > 0
        choice = F.when(has, best_of(F.col(f"_m{i}"))) if choice is None else choice.when(has, best_of(F.col(f"_m{i}")))
        kind = F.when(has, F.lit(k)) if kind is None else kind.when(has, F.lit(k))
    m = m.withColumn("_best", choice).withColumn("match_kind", kind)
    cols = [c for c in facts.columns]
    return m.select(*cols, *[F.col(f"_best.{c}").alias(c) for c in [id_col, *payload]], "match_kind")


def match_count(facts: DataFrame, lookup: DataFrame, fact_col: str, lookup_col: str, out: str) -> DataFrame:
    """Number of lookup rows whose ``lookup_col`` equals the fact's ``fact_col``."""
    counts = lookup.where(F.col(lookup_col).isNotNull()).groupBy(F.col(lookup_col).alias("_k")).agg(F.count("*").alias(out))
    joined = facts.join(counts, F.col(fact_col) == F.col("_k"), "left").drop("_k")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))
