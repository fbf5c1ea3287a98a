"""The corpus operators applied to a folder of tables: ``documents``, ``benchmark``, ``pages``, ``embeddings``, ``labels``.

Each function takes ``(spark, tables_dir)`` and returns a table of ids and checksums that shows what its
operator did to every row.  Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readsmith.llm import quality, toxicity
from readsmith.llm.decontaminate import benchmark_hits
from readsmith.llm.encoding import tokenizer_file
from readsmith.llm.filter_audit import audit_filters
from readsmith.llm.html_text import extract_text
from readsmith.llm.importance import resample
from readsmith.llm.packing import pack_documents, placed_pieces
from readsmith.llm.sharding import shard_rows
from readsmith.llm.simhash import near_duplicate_groups
from readsmith.llm.token_counts import count_tokens
from readsmith.llm.token_files import read_token_files, write_token_files
from readsmith.llm.top_k import nearest
from readsmith.llm.url_filter import judge_urls
from readsmith.tables import new_work_dir, read_table

TOKENIZER = "byte_bpe_50k.json"


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages shared with the benchmark, and with which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(None, TOKENIZER)).withColumn("over_limit", F.col("n_tokens") > 1024)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token-id files and report, from the files, where each document lies in them."""
    path = new_work_dir(spark, "token-ids")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file(None, TOKENIZER), 2, path)
    return read_token_files(spark, path)


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a uniform shuffle of all documents as 16 shards whose row counts differ by one at most, and report it from their files."""
    path = new_work_dir(spark, "shards")
    shards = shard_rows(read_table(spark, tables_dir, "documents"), 16)
    shards.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(shards.schema).parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as few sequences of up to 2,048 tokens and report, from the sequences, where each document lies in them."""
    path = new_work_dir(spark, "sequences")
    sequences = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(None, TOKENIZER), end_id=0, capacity=2048)
    sequences.write.option("compression", "zstd").parquet(path)
    return placed_pieces(spark.read.schema(sequences.schema).parquet(path))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "html"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by its likeness to URLs that rules decide."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def learning_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels but for a quarter of the documents, which is held out to measure the classifier."""
    return read_table(spark, tables_dir, "labels").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; those below 0.7 count as poor."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return quality.quality_scores(docs, learning_labels(spark, tables_dir)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without a fifth of the documents, which is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.toxicity_scores(docs, read_table(spark, tables_dir, "labels").where(~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language in every order that they can be applied in."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed as in the benchmark."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), percent=10, longest=1)
