"""Named queries over a workload folder.

Each function takes ``(spark, tables_dir)``, reads the folder's tables and
returns a DataFrame; jobs that also write outputs live in ``readsmith.plans.jobs``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readsmith.functions.patterns import DEFAULT_BAD_SCORES
from readsmith.functions.trims import standard_prefix_len
from readsmith.operators import align as A
from readsmith.operators import cluster, delivery, kmers, pairs, qc, quality, reads, sam_ops, trim
from readsmith.plans.inputs import Inputs
from readsmith.sources import fasta as fa
from readsmith.sources.fastq_lines import distinct_lines
from readsmith.sources.sam import alignments
from readsmith.tables import checkpointed

# Bad-score set 0 to 10 in Phred+33, used by the custom standard trim query.
PHRED33_Q0_TO_Q10 = "!\"#$%&'()*+"
# Custom compat bad-score set of the custom-score query.
CUSTOM_COMPAT_SET = "#+4"


# ---- parsing and validation -------------------------------------------------

def fastq_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).parsed


def fastq_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    line_stats = t.lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("line_no").alias("lines"),
        F.max(F.col("line").endswith("\r")).alias("crlf"))
    p = t.parsed

    def n(cond):
        return F.count(F.when(cond, 1))

    rec_stats = p.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), n(F.col("valid")).alias("valid_records"),
        *[n(F.col("reason") == r).alias(r) for r in ["short_record", "bad_header", "bad_separator", "length_mismatch"]],
        n(F.col("valid") & (F.length("seq") == 0)).alias("empty_reads"))
    known = delivery.unique_files(t.files).select("file_id", F.lit(True).alias("known"))
    out = line_stats.join(rec_stats, "file_id", "left").join(known, "file_id", "left")
    counts = ["records", "valid_records", "short_record", "bad_header", "bad_separator", "length_mismatch", "empty_reads"]
    return out.select("file_id", F.col("lines").cast("long"), (F.col("_rows") - F.col("lines")).alias("duplicate_rows"),
                      "crlf", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                      F.coalesce("known", F.lit(False)).alias("known"))


def compat_scan_hazards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    crlf = t.lines.groupBy("file_id").agg(
        F.countDistinct(F.when(F.col("line").endswith("\r"), F.col("line_no"))).alias("crlf_lines"))
    r = t.records
    bad_first = F.substring("phred", 1, 1).isin(*list(DEFAULT_BAD_SCORES)) & (F.length("phred") > 0)
    stats = r.groupBy("file_id").agg(
        F.count(F.when(F.col("phred").startswith("@"), 1)).alias("at_quality"),
        F.count(F.when(F.col("phred").startswith("+"), 1)).alias("plus_quality"),
        F.count(F.when(F.length("seq") == 0, 1)).alias("empty"),
        F.count(F.when(bad_first, 1)).alias("bad_first"))
    out = crlf.join(stats, "file_id", "left")
    return out.select("file_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ["at_quality", "plus_quality", "empty", "bad_first", "crlf_lines"]])


def delivery_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return delivery.delivery_resolution(t.files, t.lines)


def phred_offset_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return quality.phred_offset_detect(t.records, t.files, t.runs)


def phred64_to_phred33(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    r = quality.to_phred33(quality.with_offsets(t.records, t.files, t.runs, t.lines))
    return r.select("file_id", "read_idx", "offset", "seq", "phred")


def header_fields_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.header_fields_parse(Inputs(spark, tables_dir).records)


# ---- trims ------------------------------------------------------------------

def trim_custom_scores(spark: SparkSession, tables_dir: str, bad: str = CUSTOM_COMPAT_SET) -> DataFrame:
    return trim.compat_trims(Inputs(spark, tables_dir).records, bad)


def trim_leading_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.standard_leading(Inputs(spark, tables_dir).records) \
        .select("file_id", "read_idx", "name1", "seq", "name2", "phred")


def trim_compare_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.standard_compare(Inputs(spark, tables_dir).records)


def trim_reads_custom_standard(spark: SparkSession, tables_dir: str, bad: str = PHRED33_Q0_TO_Q10) -> DataFrame:
    return trim.standard_trailing(Inputs(spark, tables_dir).records, bad) \
        .select("file_id", "read_idx", "name1", "seq", "name2", "phred")


def trim_summary_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.trim_summary(Inputs(spark, tables_dir).records)


def bad_score_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.bad_score_census(Inputs(spark, tables_dir).records)


def trimmed_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.trimmed_length_distribution(Inputs(spark, tables_dir).records)


def min_length_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.min_length_filter(Inputs(spark, tables_dir).records, 36)


def crop_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.crop(Inputs(spark, tables_dir).records, 10, 50)


def trim_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.preview(Inputs(spark, tables_dir).records, 10)


def sampled_trim_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.sampled_preview(Inputs(spark, tables_dir).records, 0.01, seed=17)


def quality_end_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return quality.quality_end_trim(quality.with_offsets(t.records, t.files, t.runs, t.lines), 3, 3) \
        .select("file_id", "read_idx", "seq", "phred")


def sliding_window_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return quality.sliding_window_trim(quality.with_offsets(t.records, t.files, t.runs, t.lines), 4, 15) \
        .select("file_id", "read_idx", "seq", "phred")


def avg_quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return quality.avg_quality_filter(quality.with_offsets(t.records, t.files, t.runs, t.lines), 20.0)


# ---- QC reports -------------------------------------------------------------

def per_position_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return qc.per_position_quality(quality.with_offsets(t.records, t.files, t.runs, t.lines))


def base_composition_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.base_composition_by_position(Inputs(spark, tables_dir).records)


def quality_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return qc.quality_score_histogram(quality.with_offsets(t.records, t.files, t.runs, t.lines))


def gc_content_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.gc_content_per_file(Inputs(spark, tables_dir).records)


def overrepresented_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.overrepresented_sequences(Inputs(spark, tables_dir).records)


def ingested_reads(t: Inputs) -> DataFrame:
    return reads.reads_table(t.records, t.files, t.runs)


def duplication_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.duplication_levels(ingested_reads(Inputs(spark, tables_dir)))


def per_tile_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return qc.per_tile_quality(quality.with_offsets(t.records, t.files, t.runs, t.lines))


def reads_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return reads.reads_per_sample(ingested_reads(t), t.runs)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return reads.run_summary(t.parsed, t.files, t.runs)


def dedup_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.dedup_by_sequence(ingested_reads(Inputs(spark, tables_dir)))


def reads_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested_reads(Inputs(spark, tables_dir))


def near_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster.near_duplicate_clusters(Inputs(spark, tables_dir).records)


# ---- approximate summaries --------------------------------------------------

def approx_distinct_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Inputs(spark, tables_dir).records.where(F.length("seq") > 0)
    return r.groupBy("file_id").agg(F.count(F.lit(1)).alias("reads"),
                                    F.approx_count_distinct(F.upper("seq"), 0.01).cast("double").alias("distinct_est"))


def approx_read_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Inputs(spark, tables_dir).records
    q = F.percentile_approx(standard_prefix_len("phred"), [0.5, 0.9, 0.99], 10000)
    return r.groupBy("file_id").agg(q.alias("_q")).select(
        "file_id", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_quality_quantiles_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-rank quantiles from an exact per-position histogram of quality values.

    The histogram has at most one row per file, position and quality value, so
    the rank search runs on a tiny table; the answer is exact.
    """
    from pyspark.sql import Window
    from readsmith.functions.quality import scores

    t = Inputs(spark, tables_dir)
    r = quality.with_offsets(t.records, t.files, t.runs, t.lines)
    x = r.select("file_id", F.posexplode(scores(F.col("phred"), F.col("offset"))).alias("position", "q"))
    h = x.groupBy("file_id", "position", "q").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("file_id", "position").orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy("file_id", "position")))
    probs = {"q10": 0.10, "q25": 0.25, "q50": 0.50, "q75": 0.75, "q90": 0.90}
    aggs = [F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * p), F.col("q"))).cast("int").alias(k)
            for k, p in probs.items()]
    return h.groupBy("file_id", F.col("position").cast("int").alias("position")).agg(*aggs)


def kmer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmers.frequent_kmers(Inputs(spark, tables_dir).records, 21, 5)


def approx_kmer_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmers.top_kmers(Inputs(spark, tables_dir).records, 21, 20)


# ---- pairs --------------------------------------------------------------------

def fastq_interleave(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return pairs.interleave(t.records, t.files)


def pair_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return pairs.orphans(t.records, t.files)


def trim_pairs_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return pairs.trim_pairs_sync(t.records, t.files, 36).select("run_id", "lane", "pair_id", "len1", "len2", "status")


def filtered_reads_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return pairs.drop_filtered(t.records, t.files)


# ---- reference and alignment ------------------------------------------------

def reference_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fa.contigs(Inputs(spark, tables_dir).fasta)


def reference_gc_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmers.reference_gc_windows(Inputs(spark, tables_dir).fasta, 1000)


def reference_kmer_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return kmers.reference_kmer_index(fa.tiles(t.fasta, A.INDEX_TILE, 23), 24, A.INDEX_TILE)


def _hits(t: Inputs) -> DataFrame:
    return A.align(t.records.select("file_id", "read_idx", "seq"), t.fasta, 2, 24)


HIT_COLUMNS = ["file_id", "read_idx", "contig", "pos", "strand", "mismatches"]


def align_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(Inputs(spark, tables_dir)).select(*HIT_COLUMNS)


def align_too_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Inputs(spark, tables_dir).records
    return r.where(F.length("seq") < 72).select("file_id", "read_idx", F.length("seq").cast("int").alias("length"))


def align_best_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _hits(Inputs(spark, tables_dir))
    return A.best_hits(h, ["file_id", "read_idx"]).select(*HIT_COLUMNS, "n_best")


def align_unique_mappers(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _hits(Inputs(spark, tables_dir))
    return A.unique_mappers(h, ["file_id", "read_idx"]).select(*HIT_COLUMNS)


def mapping_rate_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    best = A.best_hits(_hits(t), ["file_id", "read_idx"])
    per_read = best.groupBy("file_id", "read_idx").agg(F.max("n_best").alias("n_best"))
    all_reads = t.records.select("file_id", "read_idx", (F.length("seq") >= 72).alias("eligible"))
    j = all_reads.join(per_read, ["file_id", "read_idx"], "left")
    g = j.groupBy("file_id").agg(F.count(F.when(F.col("eligible"), 1)).alias("reads"),
                                 F.count("n_best").alias("aligned"),
                                 F.count(F.when(F.col("n_best") == 1, 1)).alias("unique_reads"))
    return g.withColumn("rate", F.when(F.col("reads") > 0, F.col("aligned") / F.col("reads")))


def coverage_from_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    u = A.unique_mappers(_hits(t), ["file_id", "read_idx"])
    return A.coverage_bins(u, t.fasta, 1000)


def align_pairs_concordant(spark: SparkSession, tables_dir: str, max_insert: int = 1000) -> DataFrame:
    t = Inputs(spark, tables_dir)
    u = A.unique_mappers(_hits(t), ["file_id", "read_idx"])
    p = pairs.pairs(t.records, t.files).select("run_id", "lane", "pair_id", "file_id1", "read_idx1",
                                                "file_id2", "read_idx2")

    def side(i):
        return u.select(*[F.col(c).alias(f"{c}{i}") for c in ["file_id", "read_idx", "contig", "pos", "strand", "length"]])

    j = p.join(side(1), ["file_id1", "read_idx1"]).join(side(2), ["file_id2", "read_idx2"])
    plus_pos = F.when(F.col("strand1") == "+", F.col("pos1")).otherwise(F.col("pos2"))
    minus_end = F.when(F.col("strand1") == "-", F.col("pos1") + F.col("length1")).otherwise(F.col("pos2") + F.col("length2"))
    minus_pos = F.when(F.col("strand1") == "-", F.col("pos1")).otherwise(F.col("pos2"))
    insert = minus_end - plus_pos
    ok = (F.col("contig1") == F.col("contig2")) & (F.col("strand1") != F.col("strand2")) & \
        (plus_pos <= minus_pos) & (insert >= 1) & (insert <= max_insert)
    return j.where(ok).select("run_id", "lane", "pair_id", F.col("contig1").alias("contig"), "pos1", "pos2",
                              insert.cast("long").alias("insert_size"))


def trim_then_align_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    r = t.records
    k = standard_prefix_len("phred")
    both = r.select("file_id", "read_idx", F.lit("raw").alias("kind"), "seq").unionByName(
        r.select("file_id", "read_idx", F.lit("trim").alias("kind"), F.col("seq").substr(F.lit(1), k).alias("seq")))
    hit = A.align(both, t.fasta, 2, 24).select("file_id", "read_idx", "kind").distinct()
    flags = hit.groupBy("file_id", "read_idx").agg(
        F.max(F.col("kind") == "raw").alias("raw_hit"), F.max(F.col("kind") == "trim").alias("trim_hit"))
    j = r.select("file_id", "read_idx", (k >= 72).alias("t72")).join(flags, ["file_id", "read_idx"], "left")
    return j.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("reads"), F.count(F.when(F.col("raw_hit"), 1)).alias("raw_aligned"),
        F.count(F.when(F.col("t72"), 1)).alias("trimmed_len72"),
        F.count(F.when(F.col("t72") & F.col("trim_hit"), 1)).alias("trimmed_aligned"))


def align_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    p = pairs.pairs(t.records, t.files)
    mates = p.select("pair_id", F.lit(1).alias("mate"), F.col("seq1").alias("seq")).unionByName(
        p.select("pair_id", F.lit(2).alias("mate"), F.col("seq2").alias("seq")))
    h = A.align(mates, t.fasta, 2, 24, min_len=24)
    return h.select("pair_id", F.col("mate").cast("int").alias("mate"), "contig", "pos", "strand", "mismatches")


def hits_to_sam(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.operators.sam_render import render_sam

    t = Inputs(spark, tables_dir)
    h = A.best_hits(_hits(t), ["file_id", "read_idx"])
    records = quality.to_phred33(quality.with_offsets(t.records, t.files, t.runs, t.lines))  # as SAM asks for
    return render_sam(h, records, fa.contig_lengths(t.fasta))


# ---- SAM ------------------------------------------------------------------------

def sam_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alignments(Inputs(spark, tables_dir).sam)


def sam_header_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return sam_ops.header_check(t.sam, fa.contig_lengths(t.fasta))


def sam_flag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_ops.flag_stats(alignments(Inputs(spark, tables_dir).sam))


def sam_tags_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_ops.tags_wide(alignments(Inputs(spark, tables_dir).sam))


def sam_to_fastq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_ops.to_fastq(alignments(Inputs(spark, tables_dir).sam))


def sam_primary_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = sam_ops.primary_filter(alignments(Inputs(spark, tables_dir).sam), 20)
    return a.select("sam_id", "line_no", "qname", "flag", "rname", "pos", "mapq", "cigar")


def sam_coordinate_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    return sam_ops.coordinate_sort(alignments(t.sam), t.sam)


def sam_coverage_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_ops.coverage_depth(alignments(Inputs(spark, tables_dir).sam), 20, 1000)


def sam_insert_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_ops.insert_size_histogram(alignments(Inputs(spark, tables_dir).sam))


def sam_mismatch_rate_by_contig(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_ops.mismatch_rate_by_contig(alignments(Inputs(spark, tables_dir).sam), 20)


def sam_duplicate_marking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_ops.mark_duplicates(alignments(Inputs(spark, tables_dir).sam))


def sam_pair_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_ops.pair_consistency(alignments(Inputs(spark, tables_dir).sam))


def lines_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_lines(Inputs(spark, tables_dir).lines)


# ---- jobs that write outputs (into a fresh folder under spark.checkpoint.dir) -------

def _work(spark: SparkSession, label: str) -> str:
    from readsmith.tables import new_work_dir

    return new_work_dir(spark, label)


def trim_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import trim_preview_job as job

    return job(Inputs(spark, tables_dir).records, 10)


def reads_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import reads_ingest_job as job

    t = Inputs(spark, tables_dir)
    root = _work(spark, "reads_ingest")
    return job(spark, t.lines, t.files, t.runs, root + "/reads", root + "/quarantine")


def reads_ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import reads_ingest_incremental as job

    t = Inputs(spark, tables_dir)
    return job(spark, t.lines, t.files, t.runs, _work(spark, "reads_incremental"), n_batches=3)


def fastq_export_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import fastq_export_by_run as job

    return job(spark, ingested_reads(Inputs(spark, tables_dir)), _work(spark, "export_by_run"))


def reference_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import reference_ingest_job as job

    return job(spark, Inputs(spark, tables_dir).fasta, _work(spark, "reference"))


def sam_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import sam_ingest_job as job

    return job(spark, Inputs(spark, tables_dir).sam, _work(spark, "sam_ingest"))


def align_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import align_pairs_job as job

    t = Inputs(spark, tables_dir)
    return job(spark, t.records, t.files, t.fasta, _work(spark, "align_pairs"))


def trimmer_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import trimmer_chain_job as job

    t = Inputs(spark, tables_dir)
    return job(spark, t.records, t.files, t.runs, t.adapters, _work(spark, "trimmer_chain"), t.lines)


def dedup_reads_by_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import write_table

    return write_table(dedup_reads(spark, tables_dir), _work(spark, "dedup_reads"))


def fastq_interleave_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interleaved pairs, written as text with both mates of a pair in one record."""
    out = _work(spark, "interleave")
    df = checkpointed(fastq_interleave(spark, tables_dir))
    df.select("value").write.mode("errorifexists").text(out)
    return df


def trim_pairs_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim both mates; write paired survivors interleaved and single survivors to an unpaired folder."""
    t = Inputs(spark, tables_dir)
    p = checkpointed(pairs.trim_pairs_sync(t.records, t.files, 36))
    root = _work(spark, "pairs_sync")
    k1, k2 = F.col("len1"), F.col("len2")

    def rec(i, k):
        return [F.col(f"name1{i}"), F.col(f"seq{i}").substr(F.lit(1), k), F.col(f"name2{i}"),
                F.col(f"phred{i}").substr(F.lit(1), k)]

    p.where("status = 'both'").select(F.concat_ws("\n", *rec(1, k1), *rec(2, k2)).alias("value")) \
        .write.mode("errorifexists").text(root + "/paired")
    single = p.where("status = 'mate1_only'").select(F.concat_ws("\n", *rec(1, k1)).alias("value")).unionByName(
        p.where("status = 'mate2_only'").select(F.concat_ws("\n", *rec(2, k2)).alias("value")))
    single.write.mode("errorifexists").text(root + "/unpaired")
    return p.select("run_id", "lane", "pair_id", "len1", "len2", "status")


def sam_to_fastq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import write_mate_fastq

    return write_mate_fastq(sam_to_fastq(spark, tables_dir), _work(spark, "sam_to_fastq"))


def sam_coordinate_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.plans.jobs import write_sorted_sam

    t = Inputs(spark, tables_dir)
    aln = alignments(t.sam)
    ranked = sam_ops.coordinate_sort(aln, t.sam)
    return write_sorted_sam(aln, t.sam, ranked, _work(spark, "sam_sorted"))


# ---- streams over the tables ---------------------------------------------------------

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
FILES_SCHEMA = "file_id bigint, run_id bigint, lane int, mate int, path string, codec string, arrived_at timestamp"


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """A table as a stream, be it stored as one file or as a folder of files.

    A plain path has to be a folder here, and a pattern may also match a file.
    """
    return spark.readStream.schema(schema).parquet(posixpath.join(tables_dir, f"{name}[.]parquet"))


def stream_qc_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.streaming.qc_stream import run_totals, start_qc_stream

    t = Inputs(spark, tables_dir)
    root = _work(spark, "qc_stream")
    q_ = start_qc_stream(spark, _table_stream(spark, tables_dir, "fastq_lines", LINES_SCHEMA), t.files,
                         root + "/out", root + "/checkpoint", available_now=True)
    q_.awaitTermination()
    return run_totals(spark, root + "/out")


def stream_delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.streaming.lateness_stream import current_lateness, start_lateness_stream

    t = Inputs(spark, tables_dir)
    root = _work(spark, "lateness_stream")
    q_ = start_lateness_stream(spark, _table_stream(spark, tables_dir, "fastq_files", FILES_SCHEMA), t.runs,
                               root + "/out", root + "/checkpoint", available_now=True)
    q_.awaitTermination()
    return current_lateness(spark, root + "/out")


def fastq_parse_wrapped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with wrapped records, written as plain four-line FASTQ and read back."""
    from readsmith.plans.file_jobs import unwrap_fastq

    return unwrap_fastq(spark, Inputs(spark, tables_dir).lines, _work(spark, "unwrapped"))


def merge_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping mates merged into one longer read each."""
    from readsmith.plans.file_jobs import merge_pairs

    t = Inputs(spark, tables_dir)
    return merge_pairs(t.records, t.files, _work(spark, "merged_pairs"))


def assemble_reads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed reads assembled into longer unbranched sequences."""
    from readsmith.plans.file_jobs import assemble_reads

    t = Inputs(spark, tables_dir)
    return assemble_reads(reads.trimmed_reads(t.records, t.files), _work(spark, "assembly"))


def correct_reads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed reads with their errors repaired by the evidence of all other reads."""
    from readsmith.plans.file_jobs import repair_reads

    t = Inputs(spark, tables_dir)
    return repair_reads(reads.trimmed_reads(t.records, t.files), _work(spark, "corrected"))


def run_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of runs compared by the k-mers of their reads."""
    from readsmith.operators.similarity import run_similarity
    from readsmith.plans.jobs import write_table

    t = Inputs(spark, tables_dir)
    return write_table(run_similarity(reads.reads_table(t.records, t.files, t.runs), t.runs), _work(spark, "run_similarity"))


def sam_recalibrate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base qualities set to the error rates seen against the reference."""
    from readsmith.plans.file_jobs import recalibrate_qualities

    t = Inputs(spark, tables_dir)
    return recalibrate_qualities(t.sam, t.fasta, _work(spark, "recalibrated"))


def max_info_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    from readsmith.operators.readthrough import max_info_trim as trim_max_info

    t = Inputs(spark, tables_dir)
    return trim_max_info(quality.with_offsets(t.records, t.files, t.runs, t.lines))


# ---- building blocks of the original job, each as a query over the tables -------------

def fastq_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records as four-line text values."""
    from readsmith.sources.fastq_text import format_fastq

    return format_fastq(Inputs(spark, tables_dir).records)


def fastq_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records written as FASTQ part files, read back as lines."""
    from readsmith.sources.fastq_text import write_fastq

    out = _work(spark, "fastq_write")
    write_fastq(Inputs(spark, tables_dir).records, out, order_by=["file_id", "read_idx"])
    return spark.read.text(out, lineSep="\n")


def reads_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, untrimmed records saved as a reloadable Parquet table and read back."""
    from readsmith.plans.jobs import write_table

    return write_table(Inputs(spark, tables_dir).records, _work(spark, "reads_snapshot"))


def reads_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any four columns bound to the read schema and queried through SQL."""
    from readsmith.operators.reads import as_reads

    raw = Inputs(spark, tables_dir).records.select(
        "file_id", "read_idx", F.col("name1").alias("header"), F.col("seq").alias("bases"),
        F.col("name2").alias("separator"), F.col("phred").alias("quality"))
    reads_df = as_reads(raw, name1="header", seq="bases", name2="separator", phred="quality")
    return spark.sql("SELECT file_id, read_idx, name1, seq, name2, phred FROM {reads}", reads=reads_df)


def trim_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compat trailing trim of every valid record."""
    from readsmith.functions.trims import compat_trailing

    r = Inputs(spark, tables_dir).records
    return r.select("file_id", "read_idx", "seq", compat_trailing("seq", "phred").alias("trailing"))


def trim_trailing_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim.standard_trailing(Inputs(spark, tables_dir).records) \
        .select("file_id", "read_idx", "name1", "seq", "name2", "phred")


def trim_leading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compat leading trim of every valid record."""
    from readsmith.functions.trims import compat_leading

    r = Inputs(spark, tables_dir).records
    return r.select("file_id", "read_idx", "seq", compat_leading("seq", "phred").alias("leading"))


def trim_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original read trim: ``seq`` replaced by its compat trailing trim, all else unchanged."""
    return trim.compat_trim_reads(Inputs(spark, tables_dir).records)


def trim_reads_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim_trailing_standard(spark, tables_dir)


def trim_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original beside both compat trims, for every valid record."""
    return trim.compat_compare(Inputs(spark, tables_dir).records)


def sam_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sam_alignments(spark, tables_dir)
