"""Shuffle rows uniformly into shards whose sizes are exact.

How many rows each input partition sends to each shard is drawn first, as a matrix
of hypergeometric counts: exactly the counts that a uniform permutation of all rows
would give.  Each partition permutes its rows and deals them out by its line of
the matrix, and each shard permutes what it gets.  Whole rows are stored once and
move once, no partition needs to know another's rows, and shard sizes differ by one at most.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readsmith.tables import new_work_dir

#: Rows that one task puts in order when a shard is permuted; they are whole documents.
ORDERED_ROWS = 10_000


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls, taken without return, are among the ``good`` ones.

    Inversion of the distribution from its mode outwards, in about as many steps as its standard deviation.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    at_mode = math.exp(choose(good, mode) + choose(bad, drawn - mode) - choose(good + bad, drawn))
    left, up, down, p_up, p_down = rng.random() - at_mode, mode, mode, at_mode, at_mode
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(partitions: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; ``partitions`` and ``shards`` hold their sizes."""
    rng, room, out = random.Random(seed), list(shards), []
    for rows in partitions:
        line, left = [], sum(room)
        for s, free in enumerate(room):
            take = hypergeometric(rng, free, left - free, rows)
            left -= free
            rows -= take
            room[s] -= take
            line.append(take)
        out.append(line)
    return out


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it from 0 without gaps.

    Any columns that Parquet can hold are allowed, nulls and repeated rows included; columns named ``shard`` or ``slot`` are replaced.
    With fewer rows than shards, some shards stay empty.  An equal ``seed`` gives equal shards for input read in
    the same partitions.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    # Permuting each partition before it is stored makes a row's place in it its rank.
    stored = df.select(F.struct(*kept).alias("kept") if kept else F.lit(0).alias("kept"), F.rand(seed).alias("draw")) \
        .sortWithinPartitions("draw").select("kept", F.monotonically_increasing_id().alias("at"))
    path = new_work_dir(df.sparkSession, "permuted")
    stored.write.option("compression", "zstd").parquet(path)  # by columns, so that counting reads no documents
    stored = df.sparkSession.read.schema(stored.schema).parquet(path).select(
        "kept", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("rank"))
    sizes = sorted(tuple(r) for r in stored.groupBy("part").count().collect())  # one row for each input partition
    total = sum(n for _, n in sizes)
    matrix = communication_matrix([n for _, n in sizes], [(total + s) // shards for s in range(shards)], seed)
    ends = [(part, [sum(line[:s + 1]) for s in range(shards)]) for (part, _), line in zip(sizes, matrix)]
    ends = df.sparkSession.createDataFrame(ends, "part long, ends array<long>")
    dealt = stored.join(F.broadcast(ends), "part").select(
        "kept", F.size(F.filter("ends", lambda e: e <= F.col("rank"))).alias("shard"), F.xxhash64(F.lit(seed), "part", "rank").alias("draw"), "part", "rank")
    # A shard is permuted in random blocks that a task can sort; counts of the blocks before give each its first slot.
    blocks = max(1, -(-total // (shards * ORDERED_ROWS)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(1)), F.lit(blocks)))
    ahead = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("first"))
    slot = F.row_number().over(Window.partitionBy("shard", "block").orderBy("draw", "part", "rank")) - 1 + F.col("first")
    return dealt.join(F.broadcast(first), ["shard", "block"]).select(*([F.col("kept.*")] if kept else []), "shard", slot.cast("long").alias("slot"))
