"""From raw documents to sharded training data, one written table a stage.

Every stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one adds shard and slot. Columns
that a stage doesn't read travel packed in one, so no name of theirs can clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import decontamination, mixing, neardup, queries, sharding
from aerolens.llm.tables import maybe_among, written


READ = ["doc_id", "text", "source"]


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in the struct ``_rest``."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*[c for c in READ if c in docs.columns], F.struct(F.lit(0).alias("_none"), *rest).alias("_rest"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of documents that :func:`packed` packed, in their order."""
    return docs.select(*[F.col(c) if c in READ else F.col("_rest")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability of toxic language is below one half."""
    scored = queries.toxicity_scores(packed(docs), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return unpacked(scored.where("p_toxic < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, so one row also stays of
    copies with the same id or without one; a null id counts as the largest.
    Different texts with the same id all stay, and so does every null text.
    """
    docs_by_row = written(packed(docs).withColumn("_row", F.monotonically_increasing_id()), "pipeline-rows")
    classes = neardup.near_duplicate_classes(docs_by_row, "_row").join(docs_by_row.select("_row", "doc_id"), "_row")
    classes = written(classes, "pipeline-classes")
    first = classes.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    copies = written(classes.join(first, "_row", "left_anti").select("_row"), "pipeline-copies")
    split = maybe_among(docs_by_row, "_row", copies, "_row")
    unsure = split.where("maybe").join(copies, "_row", "left_anti")
    return unpacked(split.where("not maybe"), docs.columns).union(unpacked(unsure, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontamination.find_overlaps(packed(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return unpacked(found.where(F.size("hits") == 0), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source comes near its target weight."""
    listed = packed(docs).withColumn("sources", F.array("source"))
    _, rules = mixing.mix_sources(listed, "sources", "doc_id")
    return unpacked(mixing.apply_mix(listed, rules, "sources", "doc_id"), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their shard and slot in a reproducible shuffle."""
    placed = sharding.shuffle_into_shards(packed(docs), 40, ["doc_id", "text"])
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    return unpacked(placed.withColumn("_rest", F.struct("_rest.*", "shard", "slot")), [*own, "shard", "slot"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
