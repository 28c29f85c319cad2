"""The corpus operators applied to whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import decontamination, language, mixing, nearest, neardup, pages, phrases, quality, sharding, toxicity, urls
from aerolens.llm.tables import written

#: Hosts and paths with a fixed verdict.
URL_RULES = [
    urls.Listed("allow", "org", "/"),
    urls.Listed("block", "example.org", "/es/"),
    urls.Listed("block", "example.org", "/en/1"),
    urls.Listed("allow", "com", "/fr/"),
    urls.Listed("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def decontaminate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and the items they come from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.hit_words("hits").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the probabilities of spam and of toxic language, learned from ``labels``."""
    marks = labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("spam"), "toxic")
    return toxicity.score(docs, toxicity.train(docs, marks, ["spam", "toxic"]))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of spam and toxic language for every document, and whether it counts as toxic."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity_scores(docs, _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "p_spam", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, named by the smallest document id in it."""
    return neardup.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mix of all sources with fixed weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    mixed, _ = mixing.mix_sources(docs, "sources", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shuffle_into_shards(docs, 40, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the certified rules keep it."""
    counts = written(quality.measured(_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")), "quality-counts")
    labels = _table(spark, tables_dir, "labels").where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    cutoffs = quality.certify(counts.join(labels, "doc_id"), F.col("quality") == 1, "lang")
    return quality.judge(counts, cutoffs, "lang").select("doc_id", *quality.COUNTS, "base_failed", "kept")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL, by the listed rules or by what their verdicts have in common."""
    judged = urls.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    model = language.train(docs.where("not held_out"), language.load_pieces())
    return language.predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    found = pages.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product, in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: 256 * x.cast("double"))
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = _table(spark, tables_dir, "embeddings").where(usable).select(F.col("vec_id").alias("id"), F.transform(scaled, lambda x: F.floor(x)).alias("vector"))
    return nearest.largest_products(vectors, vectors.where("id % 50 = 0"))
