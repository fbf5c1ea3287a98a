"""Delivery lateness per run, tracked as delivery records stream in.

Repeated delivery rows are removed with streaming de-duplication on
``file_id``, runs come from a stream-static join, and the per-run aggregate is
kept in state with no watermark, so records arriving late in the stream still
count.  The result table has one row per run; each trigger writes it whole to a
new batch folder, and ``current_lateness`` reads the latest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readsmith.tables import completed_batches, replayed_output_dir


def lateness(deliveries: DataFrame, runs: DataFrame, late_days: int = 7) -> DataFrame:
    """Per run: deliveries, unknown / early / late arrivals, first and last arrival."""
    d = deliveries.dropDuplicates(["file_id"]).join(runs.select("run_id", "started_at"), "run_id")
    a, s = F.col("arrived_at"), F.col("started_at")
    return d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(a.isNull(), 1)).alias("unknown"),
        F.count(F.when(a < s, 1)).alias("early"),
        F.count(F.when(a > s + F.expr(f"INTERVAL {int(late_days)} DAYS"), 1)).alias("late"),
        F.min(a).alias("first_arrival"), F.max(a).alias("last_arrival"))


def start_lateness_stream(spark: SparkSession, deliveries_stream: DataFrame, runs: DataFrame, output_dir: str,
                          checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Keep the per-run lateness table current in ``output_dir`` (Parquet, rewritten each trigger)."""
    result = lateness(deliveries_stream, runs)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(replayed_output_dir(output_dir, batch_id))

    writer = result.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_lateness(spark: SparkSession, output_dir: str) -> DataFrame:
    """The most recent complete lateness table written by the stream."""
    return spark.read.parquet(completed_batches(spark, output_dir)[-1])
