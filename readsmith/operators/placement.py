"""Choose one joint placement for each pair of mates from the places where either could lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["run_id", "lane", "pair_id"]


def best_placements(hits: DataFrame, max_insert: int = 1000) -> DataFrame:
    """The best placement of each pair that has one: ``contig, pos1, strand1, mismatches1`` and so on, and ``insert_size``.

    ``hits`` are all places of single mates (``run_id, lane, pair_id, mate, contig, pos, strand, mismatches, length``).
    Mates belong together on opposite strands of a contig, facing each other, within ``max_insert`` bases.  The fewest
    mismatches win, then the smallest contig, positions of mate 1 and mate 2, and mate 1 on the forward strand.
    Only hits in neighbouring stretches of ``max_insert`` bases meet, so copies of a repeat elsewhere add no combinations.
    """
    stretch = F.floor(F.col("pos") / max_insert)
    place = F.struct("mate", "pos", "strand", "mismatches", "length")
    forward = hits.where("strand = '+'").select(*PAIR, "contig", stretch.alias("stretch"), place.alias("f"))
    backward = hits.where("strand = '-'").select(*PAIR, "contig", F.explode(F.array(stretch, stretch - 1)).alias("stretch"), place.alias("b"))
    insert = F.col("b.pos") + F.col("b.length") - F.col("f.pos")
    met = forward.join(backward, [*PAIR, "contig", "stretch"]).where(
        (F.col("f.mate") != F.col("b.mate")) & (F.col("f.pos") <= F.col("b.pos")) & insert.between(1, max_insert))
    first = F.col("f.mate") == 1
    one, two = (F.when(first, a).otherwise(b) for a, b in ((F.col("f"), F.col("b")), (F.col("b"), F.col("f"))))
    best = met.select(*PAIR, "contig", insert.alias("insert_size"), one.alias("one"), two.alias("two")).groupBy(*PAIR).agg(F.min(F.struct(
        (F.col("one.mismatches") + F.col("two.mismatches")).alias("total"), "contig", F.col("one.pos").alias("pos1"), F.col("two.pos").alias("pos2"),
        F.col("one.strand").alias("strand1"), F.col("two.strand").alias("strand2"),  # '+' comes before '-'
        F.col("one.mismatches").alias("mismatches1"), F.col("two.mismatches").alias("mismatches2"), "insert_size")).alias("best"))
    return best.select(*PAIR, "best.*").drop("total")
