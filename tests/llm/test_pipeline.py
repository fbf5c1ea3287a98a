import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_poor_texts_go_and_all_columns_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).selectExpr("'mine' as score", "*")
    kept = corpus_pipeline.drop_poor_texts(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    rows = kept.collect()
    assert 0 < len(rows) < docs.count() and {r.score for r in rows} == {"mine"}
    assert set(rows) <= set(docs.collect())


CLASHING = [f"'mine' as `{name}`" for name in ("_id", "_hash", "_copies", "score", "row", "first", "text_hash", "its_id")]


def test_every_stage_keeps_columns_of_any_name(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).selectExpr("*", *CLASHING)
    docs = docs.unionByName(docs.limit(3)).unionByName(docs.limit(2).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long")))
    before = set(docs.collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() < docs.count() and set(kept.collect()) <= before
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_stages_drop_what_they_are_for(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = max((r.text for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()), key=len)
    plain = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(1, plain), (2, plain + " and"), (3, "Before it. " + item + " After it."), (4, None), (5, "")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()} == {1, 3, 4}
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()} == {1, 2, 4, 5}


def test_the_whole_pipeline_packs_what_it_keeps(spark):
    sequences = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert sequences and all(0 < len(s.token_ids) <= 2048 for s in sequences)
    docs = {p.doc_id for s in sequences for p in s.pieces}
    assert 50 < len(docs) < 200
