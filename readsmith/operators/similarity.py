"""How alike sequencing runs are by the k-mers of their reads, to find swapped or repeated samples.

Each run keeps the k-mers whose hash begins with so many zero bits that about a fixed number of them is left.  Two
runs are compared by the k-mers that both would keep: a sample of either, chosen by the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readsmith.functions.text import sample_key
from readsmith.operators.kmers import coded_kmers
from readsmith.tables import checkpointed

#: A run keeps this many to twice as many k-mers; fewer only if it has no more.  The standard error is then 0.004 at most.
SKETCH = 1 << 14
#: Binary logarithm of how often a run's k-mers may occur on average before it is read twice.
SPARE = 6


def _content(reads: DataFrame, k: int, sketch: int) -> DataFrame:
    """Distinct hashes of each run's k-mers that begin with at least ``least`` zero bits: ``run_id, least, h``.

    ``least`` comes from the number of windows and leaves at least ``sketch`` hashes if a k-mer occurs up to ``2 ** SPARE``
    times on average.  Runs with fewer left are taken whole: they have few k-mers for their size.
    """
    windows = F.sum(F.greatest(F.length("seq") - k + 1, F.lit(0)))
    least = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(windows, F.lit(1)) / sketch)) - SPARE).cast("int")
    runs = checkpointed(reads.groupBy("run_id").agg(least.alias("least")))

    def hashes(of: DataFrame) -> DataFrame:
        found = coded_kmers(reads.join(F.broadcast(of), "run_id"), k, ("run_id", "least")).select("run_id", "least", F.xxhash64("code").alias("h"))
        return checkpointed(found.where("least = 0 or shiftrightunsigned(h, 64 - least) = 0").distinct())

    content = hashes(runs)
    enough = content.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= sketch)
    short = checkpointed(runs.where("least > 0").join(enough, "run_id", "left_anti").select("run_id", F.lit(0).alias("least")))
    if short.isEmpty():
        return content
    return content.join(F.broadcast(short), "run_id", "left_anti").unionByName(hashes(short))


def run_similarity(reads: DataFrame, runs: DataFrame, k: int = 21, sketch: int = SKETCH) -> DataFrame:
    """``run_a, run_b, similarity, same_sample`` for all pairs of runs with a k-mer.

    ``similarity`` is the share of both runs' distinct canonical k-mers that they have in common: exact for runs of up to
    twice ``sketch`` k-mers, and 1 for equal ones.  ``same_sample`` compares the names in ``runs``, null where one is missing.
    """
    content = _content(checkpointed(reads.select("run_id", "seq")), k, sketch)
    distinct = F.count(F.lit(1)) * F.pow(F.lit(2.0), F.max("least"))
    levels = content.groupBy("run_id").agg(F.greatest(F.max("least"), F.floor(F.log2(distinct / sketch))).cast("int").alias("level"))
    content, zeros = content.drop("least"), 64 - F.length(F.bin("h"))
    kept = checkpointed(content.join(levels, "run_id").withColumn("zeros", zeros).where("zeros >= level"))
    counts = kept.groupBy("run_id", "level", "zeros").agg(F.count(F.lit(1)).alias("n")).groupBy("run_id", "level").agg(F.collect_list(F.struct("zeros", "n")).alias("counts"))
    names = runs.groupBy("run_id").agg(F.max("sample_name").alias("sample_name")).select("run_id", sample_key("sample_name").alias("sample"))
    each = checkpointed(counts.join(names, "run_id", "left"))  # a row for each run

    def side(df: DataFrame, end: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c == "h" else f"{c.removesuffix('_id')}_{end}") for c in df.columns])

    shared = F.greatest("level_a", "level_b")
    common = side(kept, "a").join(side(kept, "b"), "h").where((F.col("run_a") < F.col("run_b")) & (F.col("zeros_a") >= shared)) \
        .groupBy("run_a", "run_b").agg(F.count(F.lit(1)).alias("common"))
    total = lambda counts: F.aggregate(F.filter(counts, lambda x: x["zeros"] >= shared), F.lit(0).cast("long"), lambda a, x: a + x["n"])
    pairs = side(each, "a").join(side(each, "b"), F.col("run_a") < F.col("run_b")).join(common, ["run_a", "run_b"], "left")
    both = F.coalesce("common", F.lit(0))
    return pairs.select("run_a", "run_b", (both / (total("counts_a") + total("counts_b") - both)).alias("similarity"), (F.col("sample_a") == F.col("sample_b")).alias("same_sample"))
