"""Trim FASTQ files continuously as they land in a watched folder.

The ``binaryFile`` source lists newly landed files; only the ``path`` column is
selected, so file contents are not read by the source.  Each micro-batch runs
the standard trim job over exactly the files of that batch and writes a fresh
folder per attempt; a batch replayed after a failure is skipped when a complete
attempt exists, and readers take one complete attempt per batch, so with the
same checkpoint every file's records appear exactly once and nothing is
overwritten.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readsmith.functions.patterns import DEFAULT_BAD_SCORES
from readsmith.operators.trim import standard_trailing
from readsmith.sources.fastq_lines import FIELDS
from readsmith.sources.fastq_text import format_fastq, read_fastq
from readsmith.tables import batch_output_dir, completed_batches, reused


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _process(spark: SparkSession, paths: list[str], output_dir: str, quarantine_dir: str, batch_id: int,
             bad: str) -> None:
    parsed = reused(read_fastq(spark, paths))
    trimmed = standard_trailing(parsed.where("valid"), bad).select("file", "read_idx", *FIELDS)
    fastq_dir = batch_output_dir(spark, posixpath.join(output_dir, "fastq"), batch_id)
    if fastq_dir:
        format_fastq(trimmed.orderBy("file", "read_idx")).write.mode("errorifexists").text(fastq_dir)
    q_dir = batch_output_dir(spark, quarantine_dir, batch_id)
    if q_dir:
        parsed.where(~F.col("valid")).select("file", "read_idx", "reason").write.mode("errorifexists").parquet(q_dir)
    rec_dir = batch_output_dir(spark, posixpath.join(output_dir, "records"), batch_id)
    if rec_dir:
        trimmed.write.mode("errorifexists").parquet(rec_dir)
    parsed.unpersist()


def start_trim_stream(spark: SparkSession, watch_dir: str, output_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, available_now: bool = False, max_files_per_trigger: int = 64,
                      bad: str = DEFAULT_BAD_SCORES) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    files = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("maxFilesPerTrigger", max_files_per_trigger).load(watch_dir).select("path")

    def each(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        if paths:
            _process(batch.sparkSession, sorted(paths), output_dir, quarantine_dir, batch_id, bad)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def trimmed_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Everything the stream has written so far: ``file, read_idx, name1, seq, name2, phred``."""
    dirs = completed_batches(spark, posixpath.join(output_dir, "records"))
    if not dirs:
        return spark.createDataFrame([], "file string, read_idx bigint, name1 string, seq string, name2 string, "
                                         "phred string")
    return spark.read.parquet(*dirs).select("file", "read_idx", *FIELDS)
