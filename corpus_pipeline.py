"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and works on
all documents that the step before it kept; ``run`` stores each result as Parquet and hands it on.

All steps but the last keep a document's columns, whatever they are called.  A null or empty text is judged like any other:
by the classifier's score for a text without words, as a near-duplicate of all texts without words, as free of
benchmark passages, and as an end id alone.  Rows that repeat an id with its text count as near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readsmith.llm.decontaminate import benchmark_hits
from readsmith.llm.encoding import tokenizer_file
from readsmith.llm.packing import pack_documents
from readsmith.llm.quality import quality_scores
from readsmith.llm.queries import TOKENIZER, learning_labels
from readsmith.llm.simhash import one_of_each_group
from readsmith.tables import new_work_dir, read_table

LEAST_SCORE = 0.7


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others"))  # a column named score stays as it is
    kept = quality_scores(rows, learning_labels(spark, tables_dir)).where(F.col("score") >= LEAST_SCORE)
    return kept.select([F.col("others")[c].alias(c) if c in others else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link."""
    return one_of_each_group(docs, shingle=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that share a passage with the benchmark."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hits = benchmark_hits(texts, read_table(spark, tables_dir, "benchmark")).where(F.col("n_hit") > 0)
    dropped = hits.select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash")).distinct()  # an id alone may be null or repeated
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash")), "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents' token ids in as few sequences of up to 2,048 as possible."""
    return pack_documents(docs, tokenizer_file(None, TOKENIZER), end_id=0, capacity=2048)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table on; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
