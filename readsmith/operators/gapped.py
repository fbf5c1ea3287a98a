"""Alignment of reads to a reference with substitutions, insertions and deletions.

A read of ``n`` bases may differ by ``n div 20`` edits.  It is cut into one seed more than that, so one seed lies between
the edits and occurs in the reference as it is.  Every such occurrence gives a band of the reference in which the read may
lie, and dynamic programming over whole batches of bands finds the fewest edits there.  No occurrence is left out, so the
result is that of comparing each read with the whole reference.  Reads under 20 bases allow no edit and are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readsmith.functions import ship_with_udfs
from readsmith.functions.dna import is_acgt, reverse_complement
from readsmith.operators.align import INDEX_TILE, kmer_index
from readsmith.sources.fasta import contig_lines, tiles
from readsmith.tables import checkpointed

ship_with_udfs(__name__)

#: Bases for each edit that a read may have.
BASES_PER_EDIT = 20
#: Lengths of seeds; a read takes the longest that fits.
SEEDS = (10, 13, 16, 20)
LEAST_TILE = 256
#: Cells of the dynamic program that are worked on at once.
CELLS = 1 << 24

# A path costs its edits, then its gaps, then its start: one number, compared at once.
_EDIT, _GAP = 1 << 42, (1 << 42) + (1 << 21)
_NEVER = 1 << 61
_CODES = np.zeros(256, np.uint8)
for _i, _base in enumerate(b"ACGT"):
    _CODES[_base] = _i + 3
_OUTSIDE = 0


def band_costs(reads: np.ndarray, windows: np.ndarray, trace: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Cheapest placement of each read in its window for every end, and with ``trace`` the step into each cell.

    ``reads`` is a matrix of base codes; ``windows`` has a column more for each gap to either side.
    """
    n, length = reads.shape
    band = windows.shape[1] - length + 1
    gaps = np.arange(band, dtype=np.int64) * _GAP
    costs = np.tile(np.arange(band, dtype=np.int64), (n, 1))
    steps = np.zeros((length, n, band), np.int8) if trace else None
    for i in range(length):
        below = windows[:, i:i + band]
        matched = costs + np.where(below == reads[:, i:i + 1], 0, _EDIT)
        matched[below == _OUTSIDE] = _NEVER
        inserted = np.full_like(costs, _NEVER)
        inserted[:, :-1] = costs[:, 1:] + _GAP
        reached = np.minimum(matched, inserted)
        costs = np.minimum(np.minimum.accumulate(reached - gaps, axis=1) + gaps, _NEVER)  # deletions run along the band
        if trace:
            steps[i] = np.where(costs < reached, 2, np.where(reached == matched, 0, 1))
    return costs, steps


def cigars(steps: np.ndarray, end: np.ndarray) -> list[str]:
    """The CIGAR string of each read, followed back from its ``end`` in the band."""
    length, n, _ = steps.shape
    at, column, rows, taken = np.full(n, length), end.copy(), np.arange(n), []
    while (at > 0).any():
        step = np.where(at > 0, steps[np.maximum(at - 1, 0), rows, column], 3)
        taken.append(step)
        at = at - np.isin(step, (0, 1))
        column = column + (step == 1) - (step == 2)
    out = []
    for path in np.array(taken[::-1]).reshape(-1, n).T:
        path = path[path < 3]
        cuts = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
        out.append("".join(f"{size}{'MID'[path[a]]}" for a, size in zip(cuts, np.diff(np.append(cuts, len(path))))))
    return out


def _codes(texts: list[str], width: int, before: list[int], other: int) -> np.ndarray:
    """Texts as rows of base codes, each after some columns outside the reference; ``other`` stands for letters but A, C, G, T."""
    out = np.full((len(texts), width), _OUTSIDE, np.uint8)
    for row, text, skip in zip(out, texts, before):
        codes = _CODES[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]
        row[skip:skip + len(codes)] = np.where(codes, codes, other)
    return out


def place_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of ``key, contig, strand, start, skip, bases, below`` to placements that keep to the allowed edits."""
    bases, below, skip, start = (batch.column(c).to_pylist() for c in ("bases", "below", "skip", "start"))
    lengths, found = np.array([len(b) for b in bases], np.int64), []
    for length in np.unique(lengths).tolist():
        same, allowed = np.flatnonzero(lengths == length), length // BASES_PER_EDIT
        size = max(1, CELLS // (length * (2 * allowed + 1)))
        for rows in (same[i:i + size] for i in range(0, len(same), size)):
            reads = _codes([bases[i] for i in rows], length, [0] * len(rows), 1)
            windows = _codes([below[i] for i in rows], length + 2 * allowed, [skip[i] for i in rows], 2)
            good = np.flatnonzero(band_costs(reads, windows)[0].min(axis=1) < (allowed + 1) * _EDIT)
            if len(good):
                costs, steps = band_costs(reads[good], windows[good], trace=True)
                end = costs.argmin(axis=1)
                for i, cost, cigar in zip(rows[good].tolist(), costs.min(axis=1).tolist(), cigars(steps, end)):
                    found.append((i, cost // _EDIT, cost % _EDIT >> 21, start[i] - skip[i] + cost % (1 << 21) + 1, cigar))
    row, edits, gaps, pos, cigar = zip(*found) if found else ([],) * 5
    at = pa.array(row, pa.int64())
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(at), pa.array(edits, pa.int32()), pa.array(gaps, pa.int32()), batch.column("contig").take(at), pa.array(pos, pa.int64()),
         batch.column("strand").take(at), pa.array(cigar, pa.string())], names=["key", "edits", "gap_bases", "contig", "pos", "strand", "cigar"])


def best_gapped(reads: DataFrame, fasta: DataFrame) -> DataFrame:
    """The best place of each read of ``reads`` (``seq`` and unique keys): keys, ``contig, pos, strand, edits, gap_bases, cigar``.

    The fewest edits win, then the fewest inserted and deleted bases, the smallest contig and position, and the forward
    strand.  Case doesn't matter, and letters other than A, C, G and T match nothing.  Reads without a place give no row.
    """
    keys = [c for c in reads.columns if c != "seq"]
    allowed = F.floor(F.col("length") / BASES_PER_EDIT).cast("int")
    both = F.array(F.struct(F.lit("+").alias("strand"), F.col("s").alias("bases")), F.struct(F.lit("-").alias("strand"), reverse_complement("s").alias("bases")))
    stranded = reads.select(F.struct(*keys).alias("key"), F.upper("seq").alias("s")).where("s != ''").select(
        "key", F.length("s").alias("length"), F.inline(both)).withColumn("allowed", allowed)
    apart = F.floor(F.col("length") / (F.col("allowed") + 1)).cast("int")
    seed = F.when(F.col("allowed") == 0, F.col("length")).otherwise(F.greatest(*[F.when(apart >= n, n) for n in SEEDS]))
    stranded = checkpointed(stranded.withColumn("apart", apart).withColumn("k", seed))
    ks = sorted(r["k"] for r in stranded.select("k").distinct().collect())  # below 20, or one of the seeds
    widths = F.col("length") + 2 * F.col("allowed")
    tile = F.greatest(F.lit(LEAST_TILE), F.pow(2, F.ceil(F.log2(widths)))).cast("long")
    sizes = sorted(r["tile"] for r in stranded.select(tile.alias("tile")).distinct().collect())  # one for each power of two
    layout = checkpointed(contig_lines(fasta))
    index = kmer_index(tiles(fasta, INDEX_TILE, max(ks, default=1) - 1, layout), ks or [1], INDEX_TILE)

    placed = ["key", "edits", "gap_bases", "contig", "pos", "strand", "cigar"]
    none = F.lit(0)
    firsts = index.where(F.col("k") < BASES_PER_EDIT).groupBy("k", "kmer").agg(F.min(F.struct("contig", "gpos")).alias("at"))
    exact = stranded.where("allowed = 0").join(firsts, (F.col("bases") == F.col("kmer")) & (F.col("length") == firsts["k"])).select(
        "key", none.alias("edits"), none.alias("gap_bases"), "at.contig", (F.col("at.gpos") + 1).alias("pos"), "strand", F.concat(F.col("length").cast("string"), F.lit("M")).alias("cigar"))

    seeds = stranded.where("allowed > 0").select("key", "strand", "k", F.explode(F.sequence(F.lit(0), "allowed")).alias("i"), "apart", "bases").select(
        "key", "strand", "k", (F.col("i") * F.col("apart")).alias("offset"), F.substring("bases", F.col("i") * F.col("apart") + 1, F.col("k")).alias("kmer"))
    bands = seeds.where(is_acgt("kmer")).join(index, ["k", "kmer"]).select("key", "strand", "contig", (F.col("gpos") - F.col("offset")).alias("diagonal")).distinct()
    first = F.col("diagonal") - F.col("allowed")
    bands = bands.join(stranded.select("key", "strand", "length", "allowed", "bases", tile.alias("tile")), ["key", "strand"]).select(
        "key", "contig", "strand", "bases", "tile", F.greatest(first, F.lit(0)).alias("start"), F.greatest(-first, F.lit(0)).cast("int").alias("skip"), widths.alias("width"))
    reference = None
    for size in sizes:
        some = tiles(fasta, size, size, layout).select("contig", "tile_no", F.col("start").alias("tile_start"), F.col("bases").alias("tile_bases"), F.lit(size).alias("tile"))
        reference = some if reference is None else reference.unionByName(some)
    if reference is None:
        return exact.select("key.*", *placed[1:])
    below = F.substring("tile_bases", (F.col("start") - F.col("tile_start") + 1).cast("int"), F.col("width") - F.col("skip"))
    met = bands.withColumn("tile_no", F.floor(F.col("start") / F.col("tile"))).join(reference, ["tile", "contig", "tile_no"]).select(
        "key", "contig", "strand", "start", "skip", "bases", below.alias("below"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield place_batch(batch)

    kind = met.schema["key"].dataType.simpleString()
    gapped = met.mapInArrow(place, f"key {kind}, edits int, gap_bases int, contig string, pos long, strand string, cigar string")
    best = gapped.unionByName(exact).groupBy("key").agg(F.min(F.struct(*placed[1:])).alias("best"))
    return best.select("key.*", "best.*").select(*keys, "contig", "pos", "strand", "edits", "gap_bases", "cigar")
