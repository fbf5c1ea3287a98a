"""Order-dependent scans over a table with a unique, increasing ``order`` column.

A window over a whole ordered table runs in a single task.  These helpers split
the order into fixed blocks instead: an aggregate gives one row per block, a
window over that small table (``rows / block_size`` rows) gives each block its
carry-in, and a window partitioned by block finishes the scan with at most
``block_size`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def carry_forward(df: DataFrame, order: str, value: str, out: str, block_size: int = DEFAULT_BLOCK,
                  partition: list[str] | None = None, inclusive: bool = True, reverse: bool = False) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at (or, not ``inclusive``, strictly) before each row.

    Rows are ordered by ``order`` within each ``partition`` group (descending
    when ``reverse``, which makes it "the next value at or after").
    """
    part = list(partition or [])
    key = -F.col(order) if reverse else F.col(order)
    df = df.withColumn("_o", key).withColumn("_blk", F.floor(F.col("_o") / block_size))
    blocks = df.groupBy(*part, "_blk").agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("_o"))).alias("_v"))
    prior = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*part, "_blk", F.last("_v", ignorenulls=True).over(prior).alias("_carry"))
    upto = 0 if inclusive else -1
    within = Window.partitionBy(*part, "_blk").orderBy("_o").rowsBetween(Window.unboundedPreceding, upto)
    return df.join(carry, part + ["_blk"]).withColumn(
        out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(within), F.col("_carry"))
    ).drop("_blk", "_carry", "_o")


def prefix_sum(df: DataFrame, order: str, value: str, out: str, block_size: int = DEFAULT_BLOCK,
               partition: list[str] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows strictly before each row (within ``partition``)."""
    part = list(partition or [])
    df = df.withColumn("_blk", F.floor(F.col(order) / block_size))
    totals = df.groupBy(*part, "_blk").agg(F.sum(value).alias("_t"))
    prior = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, "_blk", F.coalesce(F.sum("_t").over(prior), F.lit(0)).alias("_carry"))
    within = Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(carry, part + ["_blk"]).withColumn(
        out, (F.col("_carry") + F.coalesce(F.sum(value).over(within), F.lit(0))).cast("long")
    ).drop("_blk", "_carry")


def global_rank(df: DataFrame, order_cols: list) -> DataFrame:
    """Add ``rank``, the 1-based position of each row in a total order, without a single-task window.

    The table is range-partitioned and sorted, checkpointed (so both passes see
    the same rows in the same partitions), and each partition's offset is a
    running count over the per-partition row counts.
    """
    from readsmith.tables import checkpointed

    sorted_df = df.orderBy(*order_cols).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = checkpointed(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_m0", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    return sorted_df.join(offsets, "_pid").withColumn(
        "rank", (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long")).drop("_pid", "_mid", "_m0", "_off")
