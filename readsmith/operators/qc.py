"""Quality-control reports over records.

Per-base reports explode each read into positions inside one codegen stage and
aggregate immediately; partial (map-side) aggregation shrinks the data to one
row per file and position before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readsmith.functions.dna import chars
from readsmith.functions.headers import header_columns, header_fields
from readsmith.functions.quality import score_sum, scores


def per_position_quality(records_with_offset: DataFrame) -> DataFrame:
    """Per file and position: reads reaching it, mean, min and max decoded quality."""
    exploded = records_with_offset.select(
        "file_id", F.posexplode(scores(F.col("phred"), F.col("offset"))).alias("position", "q"))
    return exploded.groupBy("file_id", F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("bases"), F.avg("q").alias("mean_q"),
        F.min("q").cast("int").alias("min_q"), F.max("q").cast("int").alias("max_q"))


def base_composition_by_position(records: DataFrame) -> DataFrame:
    """Per file and position: counts of A, C, G, T, N and other letters (case-insensitive)."""
    exploded = records.select("file_id", F.posexplode(chars(F.upper("seq"))).alias("position", "b"))
    counts = [F.count(F.when(F.col("b") == b, 1)).alias(b.lower()) for b in "ACGTN"]
    other = F.count(F.when(~F.col("b").isin("A", "C", "G", "T", "N"), 1)).alias("other")
    return exploded.groupBy("file_id", F.col("position").cast("int").alias("position")).agg(*counts, other)


def quality_score_histogram(records_with_offset: DataFrame) -> DataFrame:
    """Per file and decoded quality value: number of bases."""
    exploded = records_with_offset.select("file_id", F.explode(scores(F.col("phred"), F.col("offset"))).alias("q"))
    return exploded.groupBy("file_id", F.col("q").cast("int").alias("q")).agg(F.count(F.lit(1)).alias("bases"))


def gc_content_per_file(records: DataFrame) -> DataFrame:
    """Per file and integer GC percentage: number of reads (reads without A/C/G/T left out)."""
    s = F.upper("seq")
    acgt = F.length(s) - F.length(F.translate(s, "ACGT", ""))
    gc = F.length(s) - F.length(F.translate(s, "GC", ""))
    pct = F.floor(F.lit(100) * gc / acgt).cast("int")
    return records.where(acgt > 0).groupBy("file_id", pct.alias("gc_percent")).agg(F.count(F.lit(1)).alias("reads"))


def overrepresented_sequences(records: DataFrame, min_count: int = 2, min_share: float = 0.001) -> DataFrame:
    """Whole sequences making up at least ``min_share`` of a file's non-empty reads."""
    nonempty = records.where(F.length("seq") > 0).select("file_id", F.upper("seq").alias("seq"))
    per_seq = nonempty.groupBy("file_id", "seq").agg(F.count(F.lit(1)).alias("count"))
    totals = nonempty.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_seq.where(F.col("count") >= min_count).join(totals, "file_id") \
        .withColumn("share", F.col("count") / F.col("_n")) \
        .where(F.col("share") >= min_share).select("file_id", "seq", "count", "share")


def duplication_levels(reads: DataFrame) -> DataFrame:
    """Per run, mate and copy number: distinct sequences with that many copies, and their reads."""
    per_seq = reads.where(F.length("seq") > 0) \
        .groupBy("run_id", "mate", F.upper("seq").alias("s")).agg(F.count(F.lit(1)).alias("copies"))
    return per_seq.groupBy("run_id", "mate", "copies").agg(F.count(F.lit(1)).alias("sequences")) \
        .withColumn("reads", F.col("sequences") * F.col("copies"))


def adapter_content(records_with_adapter: DataFrame, probe_len: int = 12) -> DataFrame:
    """Cumulative share of reads in which the adapter probe has started by each position.

    Input columns: ``file_id, seq, adapter``.  The per-file position axis is at
    most the longest read, so the running sum runs over that small table only.
    """
    r = records_with_adapter.select(
        "file_id", F.length("seq").alias("n"),
        (F.instr(F.upper("seq"), F.upper(F.col("adapter")).substr(F.lit(1), F.lit(probe_len))) - 1).alias("start"))
    per_file = r.groupBy("file_id").agg(F.count(F.lit(1)).alias("_reads"), F.max("n").alias("_maxlen"))
    starts = r.where(F.col("start") >= 0).groupBy("file_id", F.col("start").alias("position")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    axis = per_file.where(F.col("_maxlen") > 0).select(
        "file_id", "_reads", F.explode(F.sequence(F.lit(0), F.col("_maxlen") - 1)).alias("position"))
    w = Window.partitionBy("file_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    out = axis.join(starts, ["file_id", "position"], "left") \
        .withColumn("with_adapter", F.sum(F.coalesce("_c", F.lit(0))).over(w).cast("long"))
    return out.select("file_id", F.col("position").cast("int").alias("position"), "with_adapter",
                      (F.col("with_adapter") / F.col("_reads")).alias("share"))


def header_fields_parse(records: DataFrame) -> DataFrame:
    """Instrument, run, flowcell, lane, tile, coordinates, mate, filter flag and index of each read."""
    return records.select("file_id", "read_idx", *header_fields("name1"))


def per_tile_quality(records_with_offset: DataFrame) -> DataFrame:
    """Per file and flowcell tile: reads, bases and mean decoded quality."""
    tile = header_columns("name1")["tile"].alias("tile")
    r = records_with_offset.select("file_id", tile, F.length("phred").alias("n"),
                                   score_sum(F.col("phred"), F.col("offset")).alias("qs")).where(F.col("tile").isNotNull())
    return r.groupBy("file_id", "tile").agg(
        F.count(F.lit(1)).alias("reads"), F.sum("n").cast("long").alias("bases"), F.sum("qs").alias("_qs")) \
        .select("file_id", "tile", "reads", "bases",
                F.when(F.col("bases") > 0, F.col("_qs") / F.col("bases")).alias("mean_q"))
