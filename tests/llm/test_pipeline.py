"""The corpus pipeline: every stage works on what the stage before it kept."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_stays_of_copies_with_equal_or_no_id(spark, small_dir):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in ("a", "b", "c"))
    rows = [(7, one), (7, one), (3, one), (None, one), (None, two), (None, two), (5, three), (5, three), (5, "other text"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (None, two), (5, three), (5, "other text"), (8, None), (8, None)], key=str)


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    names = ["n_words", "items", "sources", "hits", "p_spam", "p_toxic", "maybe", "_row", "row", "pattern", "turn", "_rest", "a b"]
    own = {name: F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")) for name in names}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns(own)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert kept.where(" or ".join(f"`{name}` <> '{name} of ' || doc_id" for name in names)).count() == 0
        assert kept.select("doc_id").distinct().count() >= 0.5 * docs.select("doc_id").distinct().count(), name
        assert stage(spark, docs.limit(0), small_dir).count() == 0
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    placed = corpus_pipeline.shard(spark, docs, small_dir)
    assert placed.columns == [*docs.columns, "shard", "slot"] and placed.where("n_words <> 'n_words of ' || doc_id").count() == 0
    last = corpus_pipeline.run(spark, small_dir)
    assert last.count() == docs.count() and {"shard", "slot"} < set(last.columns)
