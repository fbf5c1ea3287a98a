"""Reference genome from FASTA text held as lines ``(line_no, line)``.

Each sequence line is assigned to the last header before it and to its offset
within that contig with block-decomposed scans, so neither step puts a whole
genome (or a whole chromosome) into one task.  Alignment works on overlapping
tiles of bounded size rather than on whole-contig strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readsmith.operators.ordering import DEFAULT_BLOCK, carry_forward, prefix_sum
from readsmith.sources.fastq_lines import strip_cr
from readsmith.sources.fastq_text import numbered_lines


def read_fasta_lines(spark: SparkSession, paths) -> DataFrame:
    """Lines of a genome's FASTA files, in path order: ``line_no, line``."""
    return numbered_lines(spark, paths, through=True).select("line_no", "line")


def contig_lines(fasta: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Sequence lines with their contig: ``header_no, line_no, offset, text`` (text as in the file).

    ``offset`` is the 0-based position of the line's first base in its contig.
    Lines before the first header and empty lines are dropped.
    """
    lines = fasta.select("line_no", strip_cr("line").alias("line"))
    is_header = F.col("line").startswith(">")
    lines = lines.withColumn("_h", F.when(is_header, F.col("line_no"))) \
        .withColumn("text", F.when(~is_header, F.trim("line"))) \
        .withColumn("_len", F.coalesce(F.length("text"), F.lit(0)))
    lines = carry_forward(lines, "line_no", "_h", "header_no", block_size)
    lines = prefix_sum(lines, "line_no", "_len", "_before", block_size)
    header_base = lines.where(F.col("_h").isNotNull()).select(F.col("_h").alias("header_no"),
                                                             F.col("_before").alias("_base"))
    seq = lines.where(F.col("header_no").isNotNull() & F.col("_h").isNull() & (F.col("_len") > 0))
    return seq.join(header_base, "header_no").select(
        "header_no", "line_no", (F.col("_before") - F.col("_base")).alias("offset"), "text")


def contig_headers(fasta: DataFrame) -> DataFrame:
    """Headers: ``header_no, contig, description``."""
    h = fasta.select("line_no", strip_cr("line").alias("line")).where(F.col("line").startswith(">"))
    body = h.select("line_no", F.col("line").substr(F.lit(2), F.lit(1 << 30)).alias("b"))
    blank = F.instr("b", " ")
    contig = F.when(blank > 0, F.col("b").substr(F.lit(1), blank - 1)).otherwise(F.col("b"))
    rest = F.when(blank > 0, F.trim(F.col("b").substr(blank + 1, F.lit(1 << 30))))
    return body.select(F.col("line_no").alias("header_no"), contig.alias("contig"),
                       F.when(rest != "", rest).alias("description"))


def contigs(fasta: DataFrame) -> DataFrame:
    """One row per contig: ``contig, description, length, masked, bases`` (bases upper-cased).

    The whole-contig string is the requested output; lines are gathered per contig
    and ordered by line number inside the aggregate.
    """
    lines = contig_lines(fasta)
    masked = F.length("text") - F.length(F.regexp_replace("text", "[a-z]", ""))
    agg = lines.groupBy("header_no").agg(
        F.sum(F.length("text")).cast("long").alias("length"),
        F.sum(masked).cast("long").alias("masked"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "")
        .alias("_bases"))
    out = contig_headers(fasta).join(agg, "header_no", "left")
    return out.select("contig", "description",
                      F.coalesce("length", F.lit(0)).cast("long").alias("length"),
                      F.coalesce("masked", F.lit(0)).cast("long").alias("masked"),
                      F.upper(F.coalesce("_bases", F.lit(""))).alias("bases"))


def contig_lengths(fasta: DataFrame) -> DataFrame:
    """``contig, length`` without assembling the bases."""
    lines = contig_lines(fasta)
    agg = lines.groupBy("header_no").agg(F.sum(F.length("text")).cast("long").alias("length"))
    return contig_headers(fasta).join(agg, "header_no", "left") \
        .select("contig", F.coalesce("length", F.lit(0)).cast("long").alias("length"))


def tiles(fasta: DataFrame, tile: int, overlap: int, lines: DataFrame | None = None) -> DataFrame:
    """Overlapping upper-case tiles: ``contig, tile_no, start, bases, contig_length``.

    Tile ``c`` starts at position ``c * tile`` and holds ``tile + overlap`` bases
    (fewer at the contig end), so any window of at most ``overlap + 1`` bases that
    starts inside tile ``c`` lies wholly in it.
    """
    base = lines if lines is not None else contig_lines(fasta)
    lines = base.withColumn("_n", F.length("text"))
    lo = F.greatest(F.lit(0), F.floor((F.col("offset") - overlap) / tile))
    hi = F.floor((F.col("offset") + F.col("_n") - 1) / tile)
    spread = lines.select("header_no", "offset", "text",
                          F.explode(F.sequence(lo.cast("long"), hi.cast("long"))).alias("tile_no"))
    spread = spread.where(
        (F.col("offset") < F.col("tile_no") * tile + tile + overlap)
        & (F.col("offset") + F.length("text") > F.col("tile_no") * tile))
    agg = spread.groupBy("header_no", "tile_no").agg(
        F.array_sort(F.collect_list(F.struct("offset", "text"))).alias("_parts"))
    first = F.col("_parts")[0]["offset"]
    joined = F.array_join(F.transform("_parts", lambda x: x["text"]), "")
    start = F.col("tile_no") * tile
    t = agg.select("header_no", "tile_no", start.alias("start"),
                   F.upper(joined).substr(start - first + 1, F.lit(tile + overlap)).alias("bases"))
    names = contig_headers(fasta).select("header_no", "contig")
    lengths = base.groupBy("header_no").agg(F.sum(F.length("text")).cast("long").alias("contig_length"))
    return t.join(names, "header_no").join(lengths, "header_no") \
        .select("contig", "tile_no", "start", "bases", "contig_length")
