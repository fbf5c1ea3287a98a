"""Which delivery of a path counts, and the per-file metadata joined to reads.

Delivery tables hold one row per delivered file (metadata, not data), so these
aggregations are small; they are still written as aggregations, never as
driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_files(files: DataFrame) -> DataFrame:
    """Delivery rows with repeated copies collapsed (copies share ``file_id``)."""
    return files.dropDuplicates(["file_id"])


def _latest_key():
    # Latest arrival wins; a NULL arrival counts as earliest; ties go to the larger file_id.
    return F.struct(F.col("arrived_at").isNotNull().alias("k0"), F.col("arrived_at").alias("k1"),
                    F.col("file_id").alias("k2"))


def latest_deliveries(files: DataFrame) -> DataFrame:
    """One row per path: the delivery that counts, with all of its columns.

    Written without a join, whose result Spark would take for far larger than it is: the true size
    lets it broadcast this table instead of shuffling reads by file.
    """
    others = [c for c in files.columns if c != "path"]
    best = unique_files(files).groupBy("path").agg(F.max_by(F.struct(*others), _latest_key()).alias("_best"))
    return best.select("path", "_best.*").where("path is not null and file_id is not null")


def delivery_resolution(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per path: deliveries, the chosen one, the superseded ones, and the chosen file's line count."""
    files = unique_files(files)
    per_path = files.groupBy("path").agg(
        F.countDistinct("file_id").alias("deliveries"),
        F.max(F.struct(_latest_key().alias("key"), F.col("run_id"), F.col("arrived_at"))).alias("_best"),
        F.array_sort(F.collect_set("file_id")).alias("_all"),
    ).select(
        "path", F.col("_best.run_id").alias("run_id"), "deliveries",
        F.col("_best.key.k2").alias("chosen_file_id"),
        F.col("_best.arrived_at").alias("chosen_arrived_at"),
        F.array_remove("_all", F.col("_best.key.k2")).alias("superseded"),
    )
    line_counts = lines.groupBy("file_id").agg(F.countDistinct("line_no").alias("chosen_lines"))
    return per_path.join(line_counts.withColumnRenamed("file_id", "chosen_file_id"), "chosen_file_id", "left") \
        .select("path", "run_id", "deliveries", "chosen_file_id", "chosen_arrived_at", "superseded",
                F.coalesce("chosen_lines", F.lit(0)).cast("long").alias("chosen_lines"))
