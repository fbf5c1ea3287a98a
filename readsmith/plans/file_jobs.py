"""Jobs that turn files of other tools into files for other tools.

Inputs are files, folders or globs, plain or gzip.  Every job refuses to write into an
existing output folder and returns what it wrote.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readsmith.functions.quality import detect_offset
from readsmith.operators import pairs
from readsmith.operators.align import align
from readsmith.operators.assembly import assemble
from readsmith.operators.correction import correct_reads
from readsmith.operators.delivery import latest_deliveries
from readsmith.operators.gapped import best_gapped
from readsmith.operators.indels import indels
from readsmith.operators.kmers import frequent_kmers
from readsmith.operators.overlaps import merge_mates
from readsmith.operators.placement import best_placements
from readsmith.operators.quality import char_extremes, to_phred33
from readsmith.operators.sam_render import render_pairs, render_realigned
from readsmith.operators.sam_ops import to_fastq
from readsmith.operators.screen import screen
from readsmith.operators.variants import aligned_runs, quality_errors, recalibrated, render_vcf, variants
from readsmith.sources.fasta import contig_lengths, read_fasta_lines
from readsmith.sources.fastq_lines import FIELDS
from readsmith.sources.fastq_text import read_fastq, read_four_line_records, write_fastq
from readsmith.sources.fastq_wrapped import parse_wrapped_fastq
from readsmith.sources.sam import alignments, parse_sam, read_sam_lines
from readsmith.tables import checkpointed, path_exists


def _new(spark: SparkSession, out_dir: str) -> None:
    if path_exists(spark, out_dir):
        raise FileExistsError(out_dir)


def interleave_files(spark: SparkSession, mate1, mate2, out_dir: str) -> DataFrame:
    """Write the pairs between mate 1 and mate 2 FASTQ files as interleaved text; returns ``value``, eight lines a pair."""
    _new(spark, out_dir)
    reads = [read_fastq(spark, paths).where("valid") for paths in (mate1, mate2)]
    found = checkpointed(pairs.pairs_of(*reads).select(pairs.interleaved().alias("value")))
    found.write.text(out_dir)
    return found


def align_files(spark: SparkSession, fastq_paths, sheet: DataFrame, fasta_path, out_dir: str, max_mismatches: int = 2) -> DataFrame:
    """Place the pairs of mate FASTQ files on a genome FASTA file, write SAM text and return its records.

    ``sheet`` tells for each ``file`` name its ``run_id``, ``lane``, ``mate`` (1 or 2) and ``qual_offset`` (null: found from the
    qualities).  Files that it doesn't name are ignored.  The SAM text lies in part files; put together in the order of their
    names they are one SAM file, whose header names every contig and has a read group ``run_id:lane`` for each lane.
    """
    _new(spark, out_dir)
    known = sheet.where("mate in (1, 2)").select("file", "run_id", "lane", "mate", "qual_offset")
    reads = read_fastq(spark, fastq_paths).where("valid").join(known, "file").withColumnRenamed("file", "file_id")
    found = char_extremes(reads.where("qual_offset is null")).select("file_id", detect_offset("min_char", "max_char").alias("found"))
    reads = reads.join(found, "file_id", "left").withColumn("offset", F.coalesce("qual_offset", "found", F.lit(33)))
    mates = pairs.pair_up(pairs.first_reads(to_phred33(reads)))
    mates = checkpointed(mates.select("run_id", "lane", "pair_id", "seq1", "phred1", "seq2", "phred2"))
    fasta = checkpointed(read_fasta_lines(spark, fasta_path))
    each = mates.select("run_id", "lane", "pair_id", F.inline(F.array(*[F.struct(F.lit(i).alias("mate"), F.col(f"seq{i}").alias("seq")) for i in (1, 2)])))
    placed = best_placements(align(each, fasta, max_mismatches, 24, min_len=24))
    path = posixpath.join(out_dir, "sam")
    render_pairs(mates.join(placed, ["run_id", "lane", "pair_id"], "left"), contig_lengths(fasta)).write.text(path)
    group = F.split(F.col("tags")["RG"], ":")
    is_placed = F.col("cigar") != "*"
    return alignments(read_sam_lines(spark, path)).select(
        group[0].cast("long").alias("run_id"), group[1].cast("int").alias("lane"), "qname", F.when(F.col("flag").bitwiseAND(64) > 0, 1).otherwise(2).alias("mate"),
        "flag", "rname", "pos", "cigar", "tlen", "seq", F.when(is_placed, F.col("tags")["NM"].cast("int")).alias("nm"))


def unwrap_fastq(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write FASTQ whose records may wrap over several lines as plain four-line FASTQ, a folder for each file.

    Invalid records go to ``quarantine``.  Returns ``file_id, read_idx`` and the four fields from the written text.
    """
    _new(spark, out_dir)
    parsed = checkpointed(parse_wrapped_fastq(lines))
    parsed.where("not valid").select("file_id", "line_no", "name1").write.parquet(posixpath.join(out_dir, "quarantine"))
    valid, text = parsed.where("valid"), posixpath.join(out_dir, "fastq")
    if valid.isEmpty():
        return valid.select("file_id", "read_idx", *FIELDS)
    valid.orderBy("file_id", "read_idx").select(F.concat_ws("\n", *FIELDS).alias("value"), "file_id").write.partitionBy("file_id").text(text)
    return read_four_line_records(spark, text, "file_id").withColumn("file_id", F.col("file_id").cast("long"))


def merge_pairs(records: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Merge overlapping mates into one read each: ``run_id, lane, pair_id, overlap, seq, phred``.

    Writes merged reads as FASTQ and all other pairs, unchanged, as interleaved FASTQ.
    """
    spark = records.sparkSession
    _new(spark, out_dir)
    found = checkpointed(merge_mates(pairs.pairs(records, files)))
    merged = found.where("overlap is not null")
    merged.select(F.concat_ws("\n", F.concat(F.lit("@"), "pair_id"), "seq", F.lit("+"), "phred")).write.text(posixpath.join(out_dir, "merged"))
    found.where("overlap is null").select(pairs.interleaved()).write.text(posixpath.join(out_dir, "pairs"))
    return merged.select("run_id", "lane", "pair_id", "overlap", "seq", "phred")


def assemble_reads(reads: DataFrame, out_dir: str, k: int = 31, min_count: int = 3) -> DataFrame:
    """Assemble ``reads`` (``seq``) from k-mers that occur ``min_count`` times: ``seq, length, coverage``.

    Writes the sequences as a table and as FASTA, named by their length, coverage and a part of their checksum.
    """
    spark = reads.sparkSession
    _new(spark, out_dir)
    assemble(checkpointed(frequent_kmers(reads, k, min_count)), k).write.parquet(posixpath.join(out_dir, "sequences"))
    found = spark.read.parquet(posixpath.join(out_dir, "sequences"))
    name = F.format_string(">%s length=%d coverage=%.1f", F.substring(F.sha2("seq", 256), 1, 16), "length", "coverage")
    found.select(F.concat_ws("\n", name, "seq")).write.text(posixpath.join(out_dir, "fasta"))
    return found


def repair_reads(reads: DataFrame, out_dir: str) -> DataFrame:
    """Repair the errors in ``reads`` by the evidence of all of them: ``path, read_idx, name1, seq, phred, corrected``.

    Writes the reads, changed or not, as a table and as FASTQ in their order.
    """
    spark = reads.sparkSession
    _new(spark, out_dir)
    correct_reads(reads).write.parquet(posixpath.join(out_dir, "reads"))
    found = spark.read.parquet(posixpath.join(out_dir, "reads"))
    write_fastq(found, posixpath.join(out_dir, "fastq"), order_by=["path", "read_idx"])
    return found.select("path", "read_idx", "name1", "seq", "phred", "corrected")


def find_variants(spark: SparkSession, sam_paths, fasta_path, out_dir: str) -> DataFrame:
    """Where the reads of SAM files disagree with a genome FASTA file.

    Writes all differences as a table, called variants as VCF text, and malformed SAM lines.
    """
    return _write_variants(spark, sam_paths, fasta_path, out_dir, lambda good, fasta: variants(aligned_runs(good), fasta))


def find_indels(spark: SparkSession, sam_paths, fasta_path, out_dir: str) -> DataFrame:
    """Insertions and deletions that the reads of SAM files show against a genome FASTA file; writes what ``find_variants`` does."""
    return _write_variants(spark, sam_paths, fasta_path, out_dir, indels)


def _write_variants(spark: SparkSession, sam_paths, fasta_path, out_dir: str, find: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    _new(spark, out_dir)
    fasta = read_fasta_lines(spark, fasta_path)
    good, malformed = parse_sam(read_sam_lines(spark, sam_paths))
    malformed.write.parquet(posixpath.join(out_dir, "quarantine"))
    find(good, fasta).write.parquet(posixpath.join(out_dir, "variants"))
    found = spark.read.parquet(posixpath.join(out_dir, "variants"))
    render_vcf(found.where("called"), fasta).write.text(posixpath.join(out_dir, "vcf"))
    return found


def realign_reads(sam_lines: DataFrame, fasta: DataFrame, out_dir: str) -> DataFrame:
    """Move the reads of SAM files to another reference, with gaps: ``sam_id, line_no`` and the columns of ``best_gapped``.

    All columns but the first two are null for reads that fit nowhere.  Writes the placements as a table and all reads as SAM
    text, in part files that follow each other in the order of their names.
    """
    spark = sam_lines.sparkSession
    _new(spark, out_dir)
    reads = checkpointed(to_fastq(alignments(sam_lines)))
    fasta = checkpointed(fasta)
    placed = best_gapped(reads.select("sam_id", "line_no", "seq"), fasta)
    reads.select("sam_id", "line_no").join(placed, ["sam_id", "line_no"], "left").write.parquet(posixpath.join(out_dir, "placements"))
    found = spark.read.parquet(posixpath.join(out_dir, "placements"))
    render_realigned(reads.join(found, ["sam_id", "line_no"]), contig_lengths(fasta)).write.text(posixpath.join(out_dir, "sam"))
    return found


def screen_reads(records: DataFrame, files: DataFrame, fasta: DataFrame, out_dir: str) -> DataFrame:
    """Part reads from a genome from all others: ``path, read_idx, matches, from_genome``, for each path's latest delivery.

    Writes both as FASTQ, records unchanged, in folders ``from_genome=<true or false>/mate=<1, 2 or 0>``.  The files of mates 1 and 2 hold
    the same pairs in the same order; reads without just one mate are under 0.
    """
    spark = records.sparkSession
    _new(spark, out_dir)
    kept = latest_deliveries(files).select("file_id", "path", "run_id", "lane", "mate")
    screen(records.join(kept, "file_id"), checkpointed(fasta)).write.parquet(posixpath.join(out_dir, "reads"))
    found = spark.read.parquet(posixpath.join(out_dir, "reads"))
    folder = F.when(F.col("in_pair"), F.col("mate")).otherwise(0).alias("mate")
    found.orderBy("run_id", "lane", "fragment", "path", "read_idx").select(F.concat_ws("\n", *FIELDS).alias("value"), "from_genome", folder) \
        .write.partitionBy("from_genome", "mate").text(posixpath.join(out_dir, "fastq"))
    return found.select("path", "read_idx", "matches", "from_genome")


def recalibrate_qualities(sam_lines: DataFrame, fasta: DataFrame, out_dir: str) -> DataFrame:
    """Set reported base qualities to the error rates seen against the reference: ``sam_id, line_no, qual``.

    Writes the table of read groups and scores, and the SAM text with new qualities, a folder for each file.
    """
    spark = sam_lines.sparkSession
    _new(spark, out_dir)
    runs = aligned_runs(alignments(sam_lines))
    called = checkpointed(variants(runs, fasta).where("called").select("contig", "pos").distinct())
    quality_errors(runs, fasta, called).write.parquet(posixpath.join(out_dir, "groups"))
    lines = checkpointed(recalibrated(sam_lines, spark.read.parquet(posixpath.join(out_dir, "groups"))))
    lines.orderBy("sam_id", "line_no").select("line", "sam_id").write.partitionBy("sam_id").text(posixpath.join(out_dir, "sam"))
    return alignments(lines).where("qual != '*'").select("sam_id", "line_no", "qual")
