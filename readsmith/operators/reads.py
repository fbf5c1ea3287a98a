"""The reads table: valid records of the delivery that counts for each path, with run metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readsmith.functions.text import sample_key
from readsmith.functions.trims import standard_prefix_len
from readsmith.operators.delivery import latest_deliveries
from readsmith.operators.trim import standard_trailing

READ_COLUMNS = ["path", "read_idx", "file_id", "run_id", "run_name", "mate",
                "name1", "seq", "name2", "phred", "qual_offset"]


READ_TYPES = {"path": "string", "read_idx": "bigint", "file_id": "bigint", "run_id": "bigint", "run_name": "string",
              "mate": "int", "name1": "string", "seq": "string", "name2": "string", "phred": "string",
              "qual_offset": "int"}


def typed(df: DataFrame) -> DataFrame:
    """Reads-table columns in order with their declared types (partition folders lose the types)."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in READ_TYPES.items()])


def reads_table(records: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid records of each path's latest delivery joined to their run.

    The delivery and run tables hold one row per file and per run.  They are broadcast, so that the records of a
    large file don't meet in one task.
    """
    kept = latest_deliveries(files).select("file_id", "path", "run_id", F.col("mate").cast("int").alias("mate"))
    named = runs.select("run_id", "run_name", F.col("qual_offset").cast("int").alias("qual_offset"))
    return records.join(F.broadcast(kept), "file_id").join(F.broadcast(named), "run_id", "left").select(*READ_COLUMNS)


def trimmed_reads(records: DataFrame, files: DataFrame) -> DataFrame:
    """Valid records of each path's latest delivery after the standard trailing trim: ``path, read_idx`` and the four fields."""
    kept = latest_deliveries(files).select("file_id", "path")
    return standard_trailing(records.join(kept, "file_id")).select("path", "read_idx", "name1", "seq", "name2", "phred")


def reads_per_sample(reads: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs, files, reads and bases per normalised sample name.

    Reads are first reduced to one row per run and path, so the per-sample
    normalisation (a small Python helper) only sees the run table.
    """
    per_path = reads.groupBy("run_id", "path").agg(
        F.count(F.lit(1)).alias("reads"), F.sum(F.length("seq")).cast("long").alias("bases"))
    samples = runs.select("run_id", sample_key("sample_name").alias("sample"))
    return per_path.join(samples, "run_id").groupBy("sample").agg(
        F.countDistinct("run_id").alias("runs"), F.countDistinct("path").alias("files"),
        F.sum("reads").cast("long").alias("reads"), F.sum("bases").cast("long").alias("bases"))


def run_summary(parsed: DataFrame, files: DataFrame, runs: DataFrame, short_len: int = 36) -> DataFrame:
    """One line per run: kept paths, records, valid records, bases, bases kept by the standard trim."""
    kept = latest_deliveries(files).select("file_id", "path", "run_id")
    k = standard_prefix_len("phred")
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.sum(F.when(F.col("valid"), F.length("seq"))).alias("bases"),
        F.sum(F.when(F.col("valid"), k)).alias("kept_standard"),
        F.count(F.when(F.col("valid") & (k < short_len), 1)).alias("short_after_trim"))
    per_run = kept.join(per_file, "file_id", "left").groupBy("run_id").agg(
        F.countDistinct("path").alias("files"),
        *[F.sum(c).alias(c) for c in ["records", "valid", "bases", "kept_standard", "short_after_trim"]])
    out = runs.select("run_id", "run_name").join(per_run, "run_id", "left")
    return out.select("run_id", "run_name",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["files", "records", "valid", "bases", "kept_standard", "short_after_trim"]])


def dedup_by_sequence(reads: DataFrame) -> DataFrame:
    """One read per (run, mate, upper-cased sequence): the smallest (path, read_idx), with the group size.

    ``min`` over a struct is a plain aggregation with map-side combining, so a
    sequence holding a large share of a run is reduced before the shuffle.
    """
    g = reads.where(F.length("seq") > 0).groupBy("run_id", "mate", F.upper("seq").alias("_s")).agg(
        F.min(F.struct("path", "read_idx")).alias("_k"), F.count(F.lit(1)).alias("copies"))
    return g.select("run_id", "mate", F.col("_k.path").alias("path"), F.col("_k.read_idx").alias("read_idx"), "copies")


def as_reads(df: DataFrame, name1: str = "name1", seq: str = "seq", name2: str = "name2",
             phred: str = "phred") -> DataFrame:
    """Bind four columns of ``df`` to the read schema (as strings), keeping every other column."""
    mapping = {name1: "name1", seq: "seq", name2: "name2", phred: "phred"}
    others = [c for c in df.columns if c not in mapping]
    return df.select(*others, *[F.col(src).cast("string").alias(dst) for src, dst in mapping.items()])
