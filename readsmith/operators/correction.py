"""Repair read errors by the evidence of all other reads.

A k-mer that many reads hold is trusted.  Bases outside all trusted k-mers of their read form stretches, and a stretch is
replaced if exactly one text with the fewest changes makes every k-mer that touches it trusted.

Such texts are walks through the graph of trusted k-mers that start at the trusted bases beside the stretch.  All
stretches walk together, several letters a round by a join with a table of continuations.  Walks with too
many changes end at once, and equal stretches with equal neighbours walk only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readsmith.functions.dna import reverse_complement
from readsmith.operators.kmers import coded_kmers, frequent_kmers
from readsmith.tables import checkpointed

#: Letters that a walk takes in one round; the rest of a walk takes half as many, and so on.
STRIDE = 8

PROBLEM = ["context", "target", "size"]


def trusted_starts(reads: DataFrame, trusted: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """Where trusted k-mers start in each read that has any: ``keys`` and the ascending array ``starts``."""
    codes = coded_kmers(trusted.select(F.col("kmer").alias("seq")), k)
    found = coded_kmers(reads, k, tuple(keys), starts=True).join(codes, "code")
    return found.groupBy(*keys).agg(F.array_sort(F.collect_list("start")).alias("starts"))


def doubtful_stretches(reads: DataFrame, starts: DataFrame, k: int, most: int, keys: list[str]) -> DataFrame:
    """Stretches outside all trusted k-mers: ``keys, start, size, flipped, context, target``.

    ``context`` holds the k - 1 trusted bases before the stretch and ``target`` the stretch with up to k - 1 bases after it.  A stretch
    that begins its read is flipped to the other strand, so that it has trusted bases before it.
    Any k bases in a row must change somewhere, so longer stretches than ``most`` changes can mend are left out.
    """
    n = F.length("seq")
    ends = F.concat(F.array(F.lit(0)), F.transform("starts", lambda s: s + k))
    gaps = F.zip_with(ends, F.concat("starts", F.array(n)), lambda a, b: F.struct(a.alias("start"), (b - a).alias("size")))
    gaps = F.filter(gaps, lambda g: (g["size"] > 0) & (g["size"] <= most + (most + 1) * (k - 1)))
    found = reads.join(starts, keys).select(*keys, "seq", F.explode(gaps).alias("gap")).select(*keys, "seq", "gap.*", (F.col("gap.start") == 0).alias("flipped"))
    piece = lambda start, size: F.substring("seq", start + 1, size)
    start, size = F.col("start"), F.col("size")
    return found.select(
        *keys, "start", "size", "flipped",
        F.when(F.col("flipped"), reverse_complement(piece(size, F.lit(k - 1)))).otherwise(piece(start - (k - 1), F.lit(k - 1))).alias("context"),
        F.when(F.col("flipped"), reverse_complement(piece(start, size))).otherwise(piece(start, size + k - 1)).alias("target"))


def continuations(trusted: DataFrame, k: int) -> dict[int, DataFrame]:
    """For 1, 2, 4, ... letters, what can follow k - 1 bases so that every k-mer is trusted: ``at, more``."""
    strands = trusted.select(F.explode(F.array("kmer", reverse_complement("kmer"))).alias("w")).distinct()
    size, table = 1, strands.select(F.substring("w", 1, k - 1).alias("at"), F.substring("w", k, 1).alias("more"))
    tables = {1: checkpointed(table)}
    while size < STRIDE:
        half = tables[size]
        first = half.select(F.col("at").alias("from"), F.col("more").alias("begun"), F.substring(F.concat("at", "more"), 1 - k, k - 1).alias("at"))
        size *= 2
        tables[size] = checkpointed(first.join(half, "at").select(F.col("from").alias("at"), F.concat("begun", "more").alias("more")))
    return tables


def _advance(walks: DataFrame, table: DataFrame, letters: int, k: int, most: int) -> DataFrame:
    """Take ``letters`` more letters in every way that keeps to ``most`` changes, all of them inside the stretch."""
    done = F.length("text")

    def cost(i: int) -> Column:
        same = F.substring("more", i + 1, 1) == F.substring("target", done + i + 1, F.lit(1))
        return F.when(same, 0).when(done + i < F.col("size"), 1).otherwise(most + 1)

    at = F.substring(F.concat("context", "text"), 1 - k, k - 1)
    changes = sum((cost(i) for i in range(letters)), F.col("changes"))
    return walks.withColumn("at", at).join(table, "at").select(*PROBLEM, F.concat("text", "more").alias("text"), changes.alias("changes")).where(F.col("changes") <= most)


def repairs(problems: DataFrame, trusted: DataFrame, k: int, most: int) -> DataFrame:
    """The one text with the fewest changes for each of the distinct ``problems`` that has one: ``context, target, size, text, changes``."""
    tables = continuations(trusted, k)
    walks = checkpointed(problems.select(*PROBLEM, F.lit("").alias("text"), F.lit(0).alias("changes")))
    left, ready = F.length("target") - F.length("text"), []
    while True:
        ready.append(walks.where(left < STRIDE))
        walks = walks.where(left >= STRIDE)
        if walks.isEmpty():
            break
        walks = checkpointed(_advance(walks, tables[STRIDE], STRIDE, k, most))
    walks, letters = ready[0], STRIDE // 2
    for more in ready[1:]:
        walks = walks.unionByName(more)
    while letters:
        walks = checkpointed(_advance(walks.where(left >= letters), tables[letters], letters, k, most).unionByName(walks.where(left < letters)))
        letters //= 2
    ways = walks.groupBy(*PROBLEM, "changes").agg(F.count(F.lit(1)).alias("ways"), F.min("text").alias("text"))
    best = ways.groupBy(*PROBLEM).agg(F.min(F.struct("changes", "ways", "text")).alias("best"))
    return best.where("best.ways = 1").select(*PROBLEM, F.substring("best.text", F.lit(1), F.col("size")).alias("text"), "best.changes")


def correct_reads(reads: DataFrame, k: int = 21, min_count: int = 3, most: int = 4) -> DataFrame:
    """``reads`` with ``seq`` in upper case and repaired, and the number of changed bases in ``corrected``.

    K-mers with at least ``min_count`` occurrences in ``reads`` are trusted, and a stretch gets at most ``most`` changes.
    Reads keep their length; those without a trusted k-mer, and stretches with several equally good repairs, stay.
    """
    if k % 2 == 0:
        raise ValueError("k must be odd, so that no k-mer is its own reverse complement")
    keys = ["_id"]  # a short key for every window
    reads = checkpointed(reads.withColumn("seq", F.upper("seq")).withColumn("_id", F.monotonically_increasing_id()))
    texts = reads.select(*keys, "seq")
    trusted = checkpointed(frequent_kmers(texts, k, min_count))
    stretches = checkpointed(doubtful_stretches(texts, trusted_starts(texts, trusted, k, keys), k, most, keys))
    found = repairs(stretches.select(*PROBLEM).distinct(), trusted, k, most)
    text = F.when(F.col("flipped"), reverse_complement("text")).otherwise(F.col("text"))
    changes = stretches.join(found, PROBLEM).groupBy(*keys).agg(
        F.collect_list(F.struct("start", "size", text.alias("text"))).alias("_repairs"), F.sum("changes").cast("int").alias("corrected"))
    repaired = F.aggregate("_repairs", F.col("seq"), lambda s, r: F.overlay(s, r["text"], r["start"] + 1, r["size"]))
    out = reads.drop("corrected").join(changes, keys, "left")
    return out.withColumn("seq", F.when(F.col("_repairs").isNull(), F.col("seq")).otherwise(repaired)) \
        .withColumn("corrected", F.coalesce("corrected", F.lit(0))).drop("_repairs", "_id")
