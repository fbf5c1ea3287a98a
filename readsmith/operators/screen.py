"""Tell reads that come from a known genome, such as a host or a control, from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readsmith.functions.headers import pair_id
from readsmith.operators.align import INDEX_TILE
from readsmith.operators.kmers import coded_kmers
from readsmith.sources.fasta import tiles
from readsmith.tables import checkpointed


def genome_matches(reads: DataFrame, fasta: DataFrame, k: int = 31, key: str = "id") -> DataFrame:
    """How many windows of ``k`` bases of each read occur in the genome, on either strand: ``key, matches``.

    Reads without such a window give no row.
    """
    known = coded_kmers(tiles(fasta, INDEX_TILE, k - 1).select(F.col("bases").alias("seq")), k).distinct()
    return coded_kmers(reads, k, (key,)).join(known, "code").groupBy(key).agg(F.count(F.lit(1)).alias("matches"))


def screen(reads: DataFrame, fasta: DataFrame) -> DataFrame:
    """``reads`` with ``matches`` and ``from_genome``; mates decide together, by any match of either.

    ``reads`` needs ``path, read_idx, run_id, lane, mate, name1, seq``.  Also adds ``fragment``, which mates share within a run and
    lane, and ``in_pair``: whether the fragment has just one read of either mate.
    """
    is_mate = F.coalesce(F.col("mate").isin(1, 2), F.lit(False))
    alone = F.concat_ws("\n", "path", F.col("read_idx").cast("string"))  # no name holds a line feed
    reads = checkpointed(reads.withColumn("_id", F.monotonically_increasing_id()))  # a short key for every window
    found = reads.join(genome_matches(reads, fasta, key="_id"), "_id", "left").drop("_id") \
        .withColumn("matches", F.coalesce("matches", F.lit(0)).cast("long")).withColumn("fragment", F.when(is_mate, pair_id("name1")).otherwise(alone))
    key = ["run_id", "lane", "fragment"]
    decided = found.groupBy(*key).agg(
        F.max(F.col("matches") > 0).alias("from_genome"), ((F.count_if(F.col("mate") == 1) == 1) & (F.count_if(F.col("mate") == 2) == 1)).alias("in_pair"))
    return found.join(decided, key)
