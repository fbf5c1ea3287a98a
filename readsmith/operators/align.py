"""Ungapped alignment of reads to a reference with at most ``m`` mismatches.

Seed and verify, as in CloudBurst (Schatz 2009): a read of length ``L`` with at
most ``m`` mismatches matches the genome exactly in at least one of ``m + 1``
disjoint seeds of length ``k = min(seed_len, L div (m + 1))``.  Seeds of both
strands are equi-joined to an index of every genome k-mer; each distinct
candidate placement is then verified against the genome window taken from a
bounded, overlapping tile.  Nothing is capped, so the result equals a brute-force
scan of every window.  Repetitive k-mers skew the seed join; adaptive
execution splits the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readsmith.functions.dna import genome_mismatches, is_acgt, reverse_complement
from readsmith.sources.fasta import contig_lengths, contig_lines, tiles
from readsmith.tables import checkpointed

# Tiles for the k-mer index: short, because taking a substring costs time proportional to its
# start position.
INDEX_TILE = 256
# Reads of any length are compared with the genome in pieces of this many bases.
PIECE = 256
PIECE_TILE = 1024


def _seed_len(length, max_mismatches: int, seed_len: int):
    return F.least(F.lit(seed_len), F.floor(length / (max_mismatches + 1))).cast("int")


def kmer_index(tiled: DataFrame, ks: list[int], tile: int) -> DataFrame:
    """``k, kmer, contig, gpos`` (0-based) for every all-ACGT k-mer of the forward strand."""
    rows = []
    for k in ks:
        n_pos = F.least(F.lit(tile), F.col("contig_length") - F.col("start") - k + 1)
        t = tiled.where(n_pos > 0).select(
            "contig", "start", "bases",
            F.explode(F.sequence(F.lit(0).cast("long"), (n_pos - 1).cast("long"))).alias("i"))
        rows.append(t.select(F.lit(k).alias("k"), F.col("bases").substr(F.col("i") + 1, F.lit(k)).alias("kmer"),
                             "contig", (F.col("start") + F.col("i")).alias("gpos")))
    idx = rows[0]
    for r in rows[1:]:
        idx = idx.unionByName(r)
    return idx.where(is_acgt("kmer"))


def align(reads: DataFrame, fasta: DataFrame, max_mismatches: int = 2, seed_len: int = 24,
          min_len: int | None = None) -> DataFrame:
    """All placements of reads ``(key..., seq)`` with at most ``max_mismatches`` mismatches.

    ``reads`` must have a ``seq`` column; every other column is a key carried to
    the output.  Reads with equal keys are told apart by their bases, and count once if these are equal too.  Reads shorter than ``min_len`` (default ``(m + 1) * seed_len``)
    are not aligned.  Output: keys, ``contig, pos`` (1-based), ``strand``,
    ``mismatches``, ``length``.
    """
    m = max_mismatches
    if min_len is None:
        min_len = (m + 1) * seed_len
    names = [c for c in reads.columns if c != "seq"]
    keys = [*names, "_bases"]
    r = reads.select(*names, F.upper("seq").alias("s")).where(F.length("s") >= min_len) \
        .withColumn("_bases", F.xxhash64("s")).withColumn("length", F.length("s")).withColumn("k", _seed_len(F.col("length"), m, seed_len))
    ks = sorted(int(row["k"]) for row in r.select("k").distinct().collect())  # at most seed_len values
    if not ks:
        return r.select(*names, F.lit(None).cast("string").alias("contig"), F.lit(None).cast("long").alias("pos"),
                        F.lit(None).cast("string").alias("strand"), F.lit(None).cast("int").alias("mismatches"),
                        F.col("length")).limit(0)
    layout = checkpointed(contig_lines(fasta))

    stranded = r.select(*keys, "length", "k", F.explode(F.array(
        F.struct(F.lit("+").alias("strand"), F.col("s").alias("t")),
        F.struct(F.lit("-").alias("strand"), reverse_complement("s").alias("t")))).alias("x")) \
        .select(*keys, "length", "k", "x.strand", "x.t")
    seeds = stranded.select(*keys, "strand", "k", F.explode(F.sequence(F.lit(0), F.lit(m))).alias("j"), "t") \
        .select(*keys, "strand", "k", (F.col("j") * F.col("k")).alias("o"),
                F.col("t").substr(F.col("j") * F.col("k") + 1, F.col("k")).alias("kmer")) \
        .where(is_acgt("kmer"))
    idx = kmer_index(tiles(fasta, INDEX_TILE, max(ks) - 1, layout), ks, INDEX_TILE)
    cand = seeds.join(idx, ["k", "kmer"]).select(*keys, "strand", "contig", (F.col("gpos") - F.col("o")).alias("p0")) \
        .where(F.col("p0") >= 0).distinct()
    cand = cand.join(stranded.select(*keys, "strand", "length", "t"), keys + ["strand"])

    # Each piece of a read is compared with the genome bases below it; the pieces' mismatches add up.
    piece_no = F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / PIECE).cast("int")))
    pieces = cand.select("*", piece_no.alias("i")).select(
        *keys, "contig", "p0", "strand", "length", "i", (F.col("p0") + F.col("i") * PIECE).alias("at"),
        F.col("t").substr(F.col("i") * PIECE + 1, F.lit(PIECE)).alias("piece"))
    pieces = pieces.withColumn("tile_no", F.floor(F.col("at") / PIECE_TILE))
    placed = pieces.join(tiles(fasta, PIECE_TILE, PIECE, layout), ["contig", "tile_no"]) \
        .where(F.col("p0") + F.col("length") <= F.col("contig_length"))
    window = F.col("bases").substr(F.col("at") - F.col("start") + 1, F.length("piece"))
    placement = [*keys, "contig", "p0", "strand", "length"]
    copies = F.count_if(F.col("i") == 0)  # of one read
    hits = placed.select(*placement, "i", genome_mismatches(F.col("piece"), window).alias("n")) \
        .groupBy(*placement).agg((F.sum("n") / copies).cast("int").alias("mismatches")).where(F.col("mismatches") <= m)
    return hits.select(*names, "contig", (F.col("p0") + 1).alias("pos"), "strand", "mismatches", "length")


def best_hits(hits: DataFrame, keys: list[str]) -> DataFrame:
    """Hits with the read's fewest mismatches, and ``n_best``, the number of such hits.

    The window is per read, so a group is bounded by the read's placements.
    """
    w = Window.partitionBy(*keys)
    best = hits.withColumn("_min", F.min("mismatches").over(w)).where(F.col("mismatches") == F.col("_min"))
    return best.withColumn("n_best", F.count(F.lit(1)).over(w)).drop("_min")


def unique_mappers(hits: DataFrame, keys: list[str]) -> DataFrame:
    """Reads with exactly one best placement."""
    return best_hits(hits, keys).where(F.col("n_best") == 1).drop("n_best")


def coverage_bins(unique: DataFrame, fasta: DataFrame, bin_size: int = 1000) -> DataFrame:
    """Covered bases and depth per contig bin, every bin of every contig included."""
    lo = F.floor((F.col("pos") - 1) / bin_size)
    hi = F.floor((F.col("pos") + F.col("length") - 2) / bin_size)
    spread = unique.select("contig", "pos", "length", F.explode(F.sequence(lo, hi)).alias("bin"))
    b0 = F.col("bin") * bin_size + 1
    b1 = F.col("bin") * bin_size + bin_size
    covered = F.least(b1, F.col("pos") + F.col("length") - 1) - F.greatest(b0, F.col("pos")) + 1
    per_bin = spread.groupBy("contig", "bin").agg(F.sum(covered).cast("long").alias("bases"))
    lengths = contig_lengths(fasta).where(F.col("length") > 0)
    axis = lengths.select("contig", "length",
                          F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / bin_size)))
                          .alias("bin"))
    bin_len = F.least(F.lit(bin_size).cast("long"), F.col("length") - F.col("bin") * bin_size)
    return axis.join(per_bin, ["contig", "bin"], "left").select(
        "contig", F.col("bin").cast("long").alias("bin"), F.coalesce("bases", F.lit(0)).cast("long").alias("bases"),
        (F.coalesce("bases", F.lit(0)) / bin_len).alias("depth"))
