"""Count the insertions and deletions that aligned reads show, however the aligner placed them.

Within a repeat, a gap can stand in several places and mean the same sequence.  Each different gap is moved to its leftmost
place before counting: tile by tile of the genome, as far as the bases before it continue its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readsmith.functions.dna import chars, is_acgt
from readsmith.operators.variants import TILE, cigar_runs, comparable_records
from readsmith.sources import fasta as fa
from readsmith.tables import checkpointed

#: Gaps that reach the start of their tile go on in tiles this much larger, up to the longest.
GROWTH, LONGEST_TILE = 8, 1 << 20

GAP = ["contig", "place", "op", "n", "inserted"]


def gaps(runs: DataFrame) -> DataFrame:
    """Insertions and deletions of ``cigar_runs``: ``sam_id, line_no, first, last`` and ``GAP``; ``place`` counts the bases before the gap."""
    inserted = F.when(F.col("run.op") == "I", F.upper(F.col("seq").substr(F.col("run.at"), F.col("run.n")))).otherwise("")
    return runs.where(F.col("run.op").isin("I", "D") & (F.col("run.n") > 0)).select(
        "sam_id", "line_no", "first", "last", "contig", (F.col("run.start") - 1).alias("place"), "run.op", "run.n", inserted.alias("inserted"))


def _with_bases(found: DataFrame, tiles: DataFrame) -> DataFrame:
    """``found`` with the inserted or deleted bases in ``bases``; those beyond the contig or with unknown bases are left out."""
    end = F.col("place") + F.col("n")
    spread = found.where("op = 'D'").withColumn("tile_no", F.explode(F.sequence(F.floor(F.col("place") / TILE), F.floor((end - 1) / TILE))))
    skip = F.greatest(F.lit(0), F.col("place") - F.col("start")).cast("int")
    part = F.col("tile").substr(skip + 1, (F.least(end - F.col("start"), F.lit(TILE)) - skip).cast("int"))
    parts = spread.join(tiles, ["contig", "tile_no"]).groupBy(*GAP).agg(F.array_sort(F.collect_list(F.struct("tile_no", part.alias("part")))).alias("parts"))
    deleted = parts.select(*GAP, F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("bases"))
    lengths = tiles.groupBy("contig").agg(F.max("contig_length").alias("_length"))
    inserted = found.where("op = 'I'").join(lengths, "contig").where(F.col("place") <= F.col("_length")).select(*GAP, F.col("inserted").alias("bases"))
    return deleted.unionByName(inserted).where(is_acgt("bases") & (F.length("bases") == F.col("n")))


def leftmost(found: DataFrame, fasta: DataFrame) -> DataFrame:
    """Distinct gaps with their variant: ``GAP, pos, ref, alt``.

    ``pos`` is that of the base before the gap, which begins ``ref`` and ``alt``.  At a contig's start it is 1, and the
    base after the gap ends them.
    """
    fasta = checkpointed(fasta.select("line_no", "line"))
    lines = checkpointed(fa.contig_lines(fasta))
    tiled = lambda size: fa.tiles(fasta, size, 0, lines=lines).select("contig", "tile_no", "start", F.col("bases").alias("tile"), "contig_length")
    first = checkpointed(tiled(TILE))
    moving = _with_bases(found, first).withColumn("at", F.col("place"))
    tiles, size, done = first, TILE, []
    before = F.col("tile").substr(F.lit(1), (F.col("at") - F.col("start")).cast("int"))
    while True:
        met = moving.where("at > 0").withColumn("tile_no", F.floor((F.col("at") - 1) / size)).join(tiles, ["contig", "tile_no"]).withColumn("before", before)
        # Bases that the gap can pass are those that repeat what stands one gap length further on.
        ahead = F.concat("before", "bases").substr(F.col("n").cast("int") + 1, F.length("before"))
        differs = F.array_position(F.zip_with(F.reverse(chars("before")), F.reverse(chars(ahead)), lambda a, b: a != b), True)
        met = met.withColumn("moved", F.when(differs > 0, differs - 1).otherwise(F.length("before")).cast("int"))
        stay = (F.length("before") - F.col("moved")).cast("int")
        met = met.select(*GAP, (F.col("at") - F.col("moved")).alias("at"), F.concat("before", "bases").substr(stay + 1, F.col("n").cast("int")).alias("bases"),
                         F.when(stay > 0, F.col("before").substr(stay, F.lit(1))).alias("base"))
        met = checkpointed(met.unionByName(moving.where("at = 0").withColumn("base", F.lit(None).cast("string"))))
        done.append(met.where("base is not null or at = 0"))
        moving = met.where("base is null and at > 0").drop("base")
        if moving.isEmpty():
            break
        size = min(size * GROWTH, LONGEST_TILE)
        tiles = tiled(size)
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    after = F.when(F.col("op") == "D", F.col("n")).otherwise(0)
    at_start = placed.where("at = 0").withColumn("tile_no", F.floor(after / TILE)).join(first, ["contig", "tile_no"], "left") \
        .withColumn("base", F.coalesce(F.col("tile").substr((after % TILE + 1).cast("int"), F.lit(1)), F.lit("")))
    long, short = F.when(F.col("at") == 0, F.concat("bases", "base")).otherwise(F.concat("base", "bases")), F.col("base")
    return placed.where("at > 0").unionByName(at_start.select(*placed.columns)).select(
        *GAP, F.greatest("at", F.lit(1)).cast("long").alias("pos"), F.when(F.col("op") == "D", long).otherwise(short).alias("ref"),
        F.when(F.col("op") == "D", short).otherwise(long).alias("alt"))


def _with_depth(counts: DataFrame, records: DataFrame) -> DataFrame:
    """``counts`` with the ``depth`` in place of ``beside``, the records that show the variant but don't reach over its place.

    Records that begin and end are summed up by position, then by stretches of ``TILE`` positions, so that a variant only meets its own stretch.
    """
    ends = records.where("last >= first").select("contig", F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("by")), F.struct(F.col("last").alias("at"), F.lit(-1).alias("by")))))
    changes = ends.unionByName(counts.select("contig", F.col("pos").alias("at"), F.lit(0).alias("by")))
    tiles = changes.groupBy("contig", "at").agg(F.sum("by").alias("by")).groupBy("contig", F.floor(F.col("at") / TILE).alias("tile_no")).agg(
        F.sum("by").alias("total"), F.collect_list(F.struct("at", "by")).alias("changes"))
    until = F.sum("total").over(Window.partitionBy("contig").orderBy("tile_no"))  # one row for each stretch of the genome
    tiles = tiles.select("contig", "tile_no", "changes", (until - F.col("total")).alias("open"))
    met = counts.withColumn("tile_no", F.floor(F.col("pos") / TILE)).join(tiles, ["contig", "tile_no"])
    over = F.aggregate("changes", F.col("open"), lambda n, c: n + F.when(c["at"] <= F.col("pos"), c["by"]).otherwise(F.lit(0).cast("long")))
    return met.select("contig", "pos", "ref", "alt", "alt_count", (over + F.col("beside")).alias("depth"))


def indels(aln: DataFrame, fasta: DataFrame, min_count: int = 2, min_share: float = 0.2) -> DataFrame:
    """Insertions and deletions against the reference: ``contig, pos, ref, alt, alt_count, depth, share, called``.

    ``depth`` counts the records that show the variant and the others that reach from ``pos`` to the next position.  A variant is called from
    ``min_count`` records and a ``min_share`` of the depth on.
    """
    records = comparable_records(aln)
    found = checkpointed(gaps(cigar_runs(records)))
    variant = ["contig", "pos", "ref", "alt"]
    shown = found.join(leftmost(found.select(*GAP).distinct(), fasta), GAP).select("sam_id", "line_no", "first", "last", *variant).distinct()
    spans = (F.col("first") <= F.col("pos")) & (F.col("last") > F.col("pos"))
    counts = checkpointed(shown.groupBy(*variant).agg(F.count(F.lit(1)).alias("alt_count"), F.count_if(~spans).alias("beside")))
    return _with_depth(counts, records).withColumn("share", F.col("alt_count") / F.col("depth")) \
        .withColumn("called", (F.col("alt_count") >= min_count) & (F.col("share") >= min_share))
