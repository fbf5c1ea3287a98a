"""End-to-end jobs that read inputs, transform them and write outputs.

Every job takes its input and output locations as arguments, refuses to write
into an existing output folder unless it says otherwise, and returns a
DataFrame of what it produced.  Inputs used by more than one write are
persisted once (memory, spilling to disk), so the scan and shuffle are not
repeated per output.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readsmith.functions.patterns import DEFAULT_BAD_SCORES
from readsmith.functions.trims import compat_trailing
from readsmith.operators import align as A
from readsmith.operators import pairs, quality, reads, sam_ops
from readsmith.operators.adapters import adapter_clip, file_adapters
from readsmith.operators.delivery import latest_deliveries, unique_files
from readsmith.operators.trim import preview, standard_trailing
from readsmith.sources import fasta as fa
from readsmith.sources.fastq_lines import FIELDS, parse_fastq_lines
from readsmith.sources.fastq_text import format_fastq, read_fastq, read_fastq_compat, write_fastq
from readsmith.sources.sam import header_contigs, parse_sam
from readsmith.tables import checkpointed, path_exists, read_text_file, reused, write_text_file


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if p and path_exists(spark, p):
            raise FileExistsError(p)


# ---- trimming jobs over FASTQ files ---------------------------------------------

def trim_fastq_job(spark: SparkSession, input_path: str, output_path: str, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """The original job: compat scan, compat trailing trim of ``seq``, four-line text records.

    ``input_path`` may be a file, a folder or a glob.  Fails if ``output_path`` exists.
    """
    _refuse_existing(spark, output_path)
    rec = read_fastq_compat(spark, input_path)
    out = format_fastq(rec.withColumn("seq", compat_trailing("seq", "phred", bad)))
    out.write.mode("errorifexists").text(output_path)
    return out


def trim_fastq_job_standard(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str | None = None,
                            ordered: bool = True, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Valid-FASTQ job: standard scan, cut ``seq`` and ``phred`` at the first bad score, write FASTQ.

    Invalid records go to ``quarantine_path`` (Parquet: ``file, read_idx, reason``).
    Returns ``file, read_idx, name1, seq, name2, phred`` of the written records.
    """
    _refuse_existing(spark, output_path, quarantine_path)
    parsed = checkpointed(read_fastq(spark, input_path))
    trimmed = standard_trailing(parsed.where("valid"), bad).select("file", "read_idx", *FIELDS)
    write_fastq(trimmed, output_path, order_by=["file", "read_idx"] if ordered else None)
    if quarantine_path:
        parsed.where(~F.col("valid")).select("file", "read_idx", "reason").write.mode("errorifexists") \
            .parquet(quarantine_path)
    return trimmed


def trim_preview_job(records: DataFrame, n: int = 10, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Print the first ``n`` reads beside both compat trims, untruncated, and return them."""
    out = preview(records, n, bad)
    out.orderBy("file_id", "read_idx").show(n, truncate=False)
    return out


# ---- reads table ------------------------------------------------------------------

_LATEST = "_LATEST"


def read_versioned(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The current version of a table written by ``write_versioned``: the newest pointer's target."""
    from readsmith.tables import filesystem

    fs, jdir = filesystem(spark, table_dir)
    pointers = sorted(st.getPath().getName() for st in fs.listStatus(jdir)
                      if st.isFile() and st.getPath().getName().startswith(_LATEST + "-"))
    version = read_text_file(spark, posixpath.join(table_dir, pointers[-1])).strip()
    reader = spark.read.schema(schema) if schema else spark.read  # a version without rows may hold no file to infer it from
    return reader.parquet(posixpath.join(table_dir, version))


def write_versioned(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder, then publish it with a new pointer file.

    Pointer names sort by version, and a pointer is renamed into place only after
    the version is complete, so readers see either the old or the new version,
    never a partial one; nothing is deleted or overwritten.
    """
    from readsmith.tables import filesystem

    version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(posixpath.join(table_dir, version))
    spark = df.sparkSession
    tmp = posixpath.join(table_dir, f"_pending-{version}")
    write_text_file(spark, tmp, version)
    fs, jtmp = filesystem(spark, tmp)
    _, jdst = filesystem(spark, posixpath.join(table_dir, f"{_LATEST}-{version}"))
    if not fs.rename(jtmp, jdst):
        raise RuntimeError(f"could not publish {version}")
    return version


def reads_ingest_job(spark: SparkSession, lines: DataFrame, files: DataFrame, runs: DataFrame, table_dir: str,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Load all deliveries into the reads table (latest delivery per path), partitioned by run.

    A rerun writes a new version and switches the pointer, so it replaces the
    table atomically.  Invalid records of kept files go to a versioned quarantine table.
    """
    parsed = reused(parse_fastq_lines(lines))
    rows = reads.reads_table(parsed.where("valid").drop("valid", "reason"), files, runs)
    write_versioned(rows, table_dir, ["run_id"])
    if quarantine_dir:
        kept = latest_deliveries(files).select("file_id", "path")
        bad = parsed.where(~F.col("valid")).join(kept, "file_id").select("path", "file_id", "read_idx", "reason")
        write_versioned(bad, quarantine_dir)
    parsed.unpersist()
    return reads.typed(read_versioned(spark, table_dir, rows.schema))


def delivery_batches(files: DataFrame, n_batches: int) -> DataFrame:
    """Deliveries numbered into ``n_batches`` consecutive batches by arrival (NULL first, ties by file_id)."""
    from readsmith.operators.ordering import global_rank

    f = unique_files(files).withColumn("_known", F.col("arrived_at").isNotNull())
    ranked = global_rank(f, ["_known", "arrived_at", "file_id"])
    total = max(ranked.count(), 1)
    return ranked.withColumn("batch", F.floor((F.col("rank") - 1) * n_batches / F.lit(total)).cast("int")) \
        .drop("_known", "rank")


def merge_deliveries(spark: SparkSession, lines: DataFrame, batch_files: DataFrame, runs: DataFrame,
                     table_dir: str) -> bool:
    """Upsert one batch of deliveries into the reads table at ``table_dir``.

    For every path in the batch, all rows of that path are replaced by the valid
    records of the batch's latest delivery of it, also if the path belonged to
    another run before.  Only the run partitions that gain or lose rows are
    rewritten (dynamic partition overwrite).  Each gets an empty marker row, so that one that
    loses all its reads is replaced too; ``merged_reads`` leaves the markers out.  The merged
    file_ids are logged; a batch whose file_ids are all logged is skipped, so
    a rerun changes nothing.  Returns whether the batch was merged.
    """
    data_dir = posixpath.join(table_dir, "data")
    log_dir = posixpath.join(table_dir, "_merged")
    batch_files = unique_files(batch_files)
    if path_exists(spark, log_dir):
        done = spark.read.parquet(log_dir).select("file_id")
        if batch_files.select("file_id").join(done, "file_id", "left_anti").limit(1).count() == 0:
            return False
    new_rows = reads.reads_table(parse_fastq_lines(lines.join(F.broadcast(batch_files.select("file_id")), "file_id", "left_semi"))
                                 .where("valid").drop("valid", "reason"), batch_files, runs)
    paths = F.broadcast(batch_files.select("path").distinct())
    touched, merged = batch_files.select("run_id"), new_rows.select(*reads.READ_COLUMNS)
    if path_exists(spark, data_dir):
        old = spark.read.schema(merged.schema).parquet(data_dir)
        touched = touched.unionByName(old.join(paths, "path", "left_semi").select("run_id"))
        merged = old.join(F.broadcast(touched.distinct()), "run_id", "left_semi").join(paths, "path", "left_anti").where(F.col("path").isNotNull()) \
            .select(*reads.READ_COLUMNS).unionByName(merged)
    merged = checkpointed(merged.unionByName(touched.distinct(), allowMissingColumns=True))
    conf = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(conf, None)
    spark.conf.set(conf, "dynamic")
    try:
        merged.write.mode("overwrite").partitionBy("run_id").parquet(data_dir)
    finally:
        if before is None:
            spark.conf.unset(conf)
        else:
            spark.conf.set(conf, before)
    batch_files.select("file_id", F.lit(uuid.uuid4().hex).alias("merge_id")).write.mode("append").parquet(log_dir)
    return True


def reads_ingest_incremental(spark: SparkSession, lines: DataFrame, files: DataFrame, runs: DataFrame,
                             table_dir: str, n_batches: int = 3) -> DataFrame:
    """Merge deliveries batch by batch, in arrival order, into the reads table."""
    numbered = checkpointed(delivery_batches(files, n_batches))
    for b in range(n_batches):
        merge_deliveries(spark, lines, numbered.where(F.col("batch") == b).drop("batch"), runs, table_dir)
    return merged_reads(spark, table_dir)


def merged_reads(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reads of a table kept by ``merge_deliveries``."""
    return reads.typed(spark.read.parquet(posixpath.join(table_dir, "data")).where(F.col("path").isNotNull()))


# ---- exports --------------------------------------------------------------------------

def fastq_export_by_run(spark: SparkSession, reads_df: DataFrame, out_root: str) -> DataFrame:
    """Write one FASTQ folder per run and mate (mate 0 for single-end), records in path then read_idx order.

    The output is range-partitioned on ``(run_name, mate, path, read_idx)``, so
    the part files of a folder, in name order, hold its records in order.  The
    returned rows are read back from the folders and matched to the reads by
    their position within the folder.
    """
    from pyspark.sql import Window

    from readsmith.operators.ordering import global_rank
    from readsmith.sources.fastq_text import numbered_lines

    _refuse_existing(spark, out_root)
    r = reads_df.withColumn("mate", F.coalesce(F.col("mate"), F.lit(0)).cast("int"))
    order = ["run_name", "mate", "path", "read_idx"]
    r.orderBy(*order).select(F.concat_ws("\n", *FIELDS).alias("value"), "run_name", "mate") \
        .write.mode("errorifexists").partitionBy("run_name", "mate").text(out_root)

    ranked = global_rank(r.select(*order), order)
    first = ranked.groupBy("run_name", "mate").agg(F.min("rank").alias("_r0"))
    expect = ranked.join(first, ["run_name", "mate"]).select(
        "run_name", "mate", "path", "read_idx", (F.col("rank") - F.col("_r0")).alias("k"))

    back = numbered_lines(spark, out_root, keep=["run_name", "mate"])
    parts = back.select("file_path", "file", F.col("run_name").cast("string").alias("run_name"),
                        F.col("mate").cast("int").alias("mate")).distinct()
    parsed = parse_fastq_lines(back.select(F.col("file_path").alias("file_id"), "line_no", "line")) \
        .withColumnRenamed("read_idx", "part_idx")
    recs = parsed.join(parts.withColumnRenamed("file_path", "file_id"), "file_id")
    per_part = recs.groupBy("run_name", "mate", "file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("run_name", "mate").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    recs = recs.join(per_part, ["run_name", "mate", "file"]).withColumn("k", F.col("_off") + F.col("part_idx"))
    out = recs.join(expect, ["run_name", "mate", "k"])
    # An empty read at the end of a file leaves an empty last line, which parsing drops.
    phred = F.when((F.col("seq") == "") & F.col("phred").isNull(), F.lit("")).otherwise(F.col("phred"))
    return out.withColumn("phred", phred).select("run_name", "mate", "path", "read_idx", *FIELDS)


# ---- alignment, reference and SAM jobs ----------------------------------------------

def reference_ingest_job(spark: SparkSession, fasta: DataFrame, out_dir: str) -> DataFrame:
    """Assemble FASTA lines into the contig table and write it as Parquet."""
    _refuse_existing(spark, out_dir)
    fa.contigs(fasta).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def sam_ingest_job(spark: SparkSession, sam_lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed alignments, header contigs and quarantined lines, each written as Parquet under ``out_dir``."""
    _refuse_existing(spark, out_dir)
    good, bad = parse_sam(sam_lines)
    good.write.mode("errorifexists").parquet(posixpath.join(out_dir, "alignments"))
    bad.write.mode("errorifexists").parquet(posixpath.join(out_dir, "quarantine"))
    header_contigs(sam_lines).write.mode("errorifexists").parquet(posixpath.join(out_dir, "contigs"))
    return spark.read.parquet(posixpath.join(out_dir, "alignments"))


def align_pairs_job(spark: SparkSession, records: DataFrame, files: DataFrame, fasta: DataFrame, out_dir: str,
                    max_mismatches: int = 2) -> DataFrame:
    """Interleave mates, align both mates to the reference and write the hits table.

    Pairs of different lanes may share a ``pair_id``; where both have a mate at one place, the better hit counts.
    """
    _refuse_existing(spark, out_dir)
    p = reused(pairs.pairs(records, files))
    value = F.concat_ws("\n", "name11", "seq1", "name21", "phred1", "name12", "seq2", "name22", "phred2")
    p.select(value.alias("value")).write.mode("errorifexists").text(posixpath.join(out_dir, "interleaved"))
    mates = p.select("pair_id", F.lit(1).alias("mate"), F.col("seq1").alias("seq")).unionByName(
        p.select("pair_id", F.lit(2).alias("mate"), F.col("seq2").alias("seq")))
    hits = A.align(mates, fasta, max_mismatches, 24, min_len=24).groupBy("pair_id", "mate", "contig", "pos", "strand").agg(F.min("mismatches").alias("mismatches"))
    hits.write.mode("errorifexists").parquet(posixpath.join(out_dir, "hits"))
    p.unpersist()
    return spark.read.parquet(posixpath.join(out_dir, "hits"))


def trimmer_chain(records: DataFrame, files: DataFrame, runs: DataFrame, adapters: DataFrame,
                  min_len: int = 36, lines: DataFrame | None = None) -> DataFrame:
    """Unify encoding, clip adapters, trim ends and windows, drop short reads (latest deliveries only)."""
    kept = latest_deliveries(files).select("file_id", "path")
    r = records.join(kept, "file_id")
    r = quality.to_phred33(quality.with_offsets(r, files, runs, lines)).withColumn("offset", F.lit(33))
    r = adapter_clip(r, file_adapters(files, runs, adapters)).drop("clipped")
    r = quality.quality_end_trim(r, 3, 3)
    r = quality.sliding_window_trim(r, 4, 15)
    return r.where(F.length("seq") >= min_len).select("path", "read_idx", "file_id", "name1", "seq", "name2", "phred")


def trimmer_chain_job(spark: SparkSession, records: DataFrame, files: DataFrame, runs: DataFrame,
                      adapters: DataFrame, out_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Run the trimmer chain; write the cleaned reads as a table and as FASTQ per input file, and read counts in and out.

    Returns ``path, read_idx, name1, seq, phred`` from the written table.
    """
    _refuse_existing(spark, out_dir)
    records = reused(records)
    trimmer_chain(records, files, runs, adapters, lines=lines).write.mode("errorifexists").parquet(posixpath.join(out_dir, "reads"))
    out = spark.read.parquet(posixpath.join(out_dir, "reads"))
    out.orderBy("file_id", "read_idx").select(F.concat_ws("\n", *FIELDS).alias("value"), "file_id") \
        .write.mode("errorifexists").partitionBy("file_id").text(posixpath.join(out_dir, "fastq"))
    kept = latest_deliveries(files).select("file_id", "path")
    reads_in = records.join(kept, "file_id").groupBy("file_id", "path").agg(F.count(F.lit(1)).alias("reads_in"))
    reads_out = out.groupBy("file_id").agg(F.count(F.lit(1)).alias("reads_out"))
    reads_in.join(reads_out, "file_id", "left").select("file_id", "path", "reads_in",
                                                       F.coalesce("reads_out", F.lit(0)).alias("reads_out")) \
        .write.mode("errorifexists").parquet(posixpath.join(out_dir, "counts"))
    records.unpersist()
    return out.select("path", "read_idx", "name1", "seq", "phred")


def write_table(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as Parquet (fails if ``out_dir`` exists) and return the written table."""
    spark = df.sparkSession
    _refuse_existing(spark, out_dir)
    df.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def write_mate_fastq(df: DataFrame, out_dir: str) -> DataFrame:
    """Write FASTQ records into ``mate=1``, ``mate=2`` and ``mate=0`` (unpaired) folders."""
    _refuse_existing(df.sparkSession, out_dir)
    df = checkpointed(df)
    df.orderBy("sam_id", "line_no").select(F.concat_ws("\n", *FIELDS).alias("value"),
                                           F.coalesce(F.col("mate"), F.lit(0)).alias("mate")) \
        .write.mode("errorifexists").partitionBy("mate").text(out_dir)
    return df


def write_sorted_sam(aln: DataFrame, sam_lines: DataFrame, ranked: DataFrame, out_dir: str) -> DataFrame:
    """Write all records in coordinate order behind one merged header."""
    _refuse_existing(aln.sparkSession, out_dir)
    lengths = header_contigs(sam_lines).where(F.col("contig").isNotNull()).groupBy(F.col("contig").alias("rname")).agg(F.first("length").alias("length"))
    known = lengths.join(sam_ops.contig_order(sam_lines), "rname", "left")  # contigs of other files follow by name, as their records do
    header = lambda group, key, name, value: (F.lit(group).alias("_g"), key.cast("long").alias("_k"), name.alias("_n"), value.alias("value"))
    none = F.lit("")
    hd = aln.sparkSession.range(1).select(*header(0, F.lit(0), none, F.lit("@HD\tVN:1.6\tSO:coordinate")))
    sq = known.select(*header(1, F.coalesce("contig_rank", F.lit(2**62)), F.col("rname"),
                              F.concat(F.lit("@SQ\tSN:"), F.col("rname"), F.lit("\tLN:"), F.col("length").cast("string"))))
    other = sam_lines.where(F.col("line").rlike("^@(RG|PG|CO)\t")).select("line").distinct()
    other = other.select(*header(2, F.when(F.col("line").startswith("@RG"), 0).when(F.col("line").startswith("@PG"), 1).otherwise(2), F.col("line"), F.col("line")))
    src = sam_lines.select("sam_id", "line_no", "line")
    body = ranked.join(src, ["sam_id", "line_no"]).select(*header(3, F.col("rank"), none, F.col("line")))
    hd.unionByName(sq).unionByName(other).unionByName(body).orderBy("_g", "_k", "_n").select("value").write.mode("errorifexists").text(out_dir)
    return ranked
