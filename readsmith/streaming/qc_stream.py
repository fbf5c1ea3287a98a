"""Running per-run read totals while FASTQ lines stream in.

Lines of one file may arrive in different micro-batches, and repeated rows may arrive
at any time.  Each batch stores its lines, in folders by file, and then parses the files it touched
again from all of their lines, just as a table of lines is parsed.  The newest totals of
each file count.  So the stream keeps no state per read, and late lines, copies and
replayed batches change a file's totals only if they change its records.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readsmith.functions.trims import standard_prefix_len
from readsmith.sources.fastq_lines import parse_fastq_lines
from readsmith.tables import checkpointed, completed_batches, replayed_output_dir

#: Folders that a batch's lines are spread over, so that a later batch reads only those of its files.
BUCKETS = 64
_LINES = "file_id long, run_id long, line_no long, line string, bucket int"
_TOTALS = ["reads", "bases", "kept", "invalid"]
_FILES = "file_id long, run_id long, batch long, reads long, bases long, kept long, invalid long"


def file_totals(lines: DataFrame) -> DataFrame:
    """Per file of ``lines`` (with ``run_id``): valid reads, their bases, bases kept by the standard trim, and invalid records."""
    valid = F.col("valid")
    per_file = parse_fastq_lines(lines).groupBy("file_id").agg(
        F.count(F.when(valid, 1)).alias("reads"), F.sum(F.when(valid, F.length("seq"))).alias("bases"),
        F.sum(F.when(valid, standard_prefix_len("phred"))).alias("kept"), F.count(F.when(~valid, 1)).alias("invalid"))
    return lines.groupBy("file_id").agg(F.max("run_id").alias("run_id")).join(per_file, "file_id", "left").select(
        "file_id", "run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _TOTALS])


def start_qc_stream(spark: SparkSession, lines_stream: DataFrame, files: DataFrame, output_dir: str,
                    checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start the running-totals stream over a streaming DataFrame of ``(file_id, line_no, line)``."""
    runs_of = files.groupBy("file_id").agg(F.max("run_id").alias("run_id"))
    stored, totals = posixpath.join(output_dir, "lines"), posixpath.join(output_dir, "files")

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = batch.join(runs_of, "file_id").withColumn("bucket", F.pmod(F.xxhash64("file_id"), F.lit(BUCKETS)).cast("int"))
        new = replayed_output_dir(stored, batch_id)
        known.select("file_id", "run_id", "line_no", "line", "bucket").write.partitionBy("bucket").parquet(new)
        read = lambda path: session.read.schema(_LINES).parquet(path)
        touched = checkpointed(read(new).select("bucket", "file_id").distinct())
        lines = read(new)
        for path in completed_batches(session, stored):
            if f"/batch={batch_id}-" not in path:
                lines = lines.unionByName(read(path))
        file_totals(lines.join(touched, ["bucket", "file_id"], "left_semi")).withColumn("batch", F.lit(batch_id).cast("long")) \
            .write.parquet(replayed_output_dir(totals, batch_id))

    writer = lines_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current totals per run: ``run_id, deliveries, reads, bases, kept, invalid``."""
    batches = completed_batches(spark, posixpath.join(output_dir, "files"))
    found = spark.read.schema(_FILES).parquet(*batches) if batches else spark.createDataFrame([], _FILES)
    newest = found.groupBy("file_id").agg(F.max(F.struct("batch", "run_id", *_TOTALS)).alias("f")).select("file_id", "f.*")
    return newest.groupBy("run_id").agg(F.count(F.lit(1)).alias("deliveries"), *[F.sum(c).alias(c) for c in _TOTALS])
