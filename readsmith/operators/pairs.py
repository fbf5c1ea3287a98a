"""Mate pairing for paired-end runs.

Mates share ``(run_id, lane, pair_id)``; pairing is an equi-join on that key
between the mate-1 and mate-2 reads, so both mates of a pair meet in one task
and each pair becomes one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readsmith.functions.headers import header_columns, pair_id
from readsmith.functions.trims import standard_prefix_len
from readsmith.operators.delivery import latest_deliveries
from readsmith.sources.fastq_lines import FIELDS


def mate_reads(records: DataFrame, files: DataFrame) -> DataFrame:
    """Valid reads of the latest delivery of each mate-1 or mate-2 path, one per pair_id and file."""
    kept = latest_deliveries(files).where(F.col("mate").isin(1, 2)).select("file_id", "run_id", "lane", "mate")
    return first_reads(records.join(kept, "file_id"))


def first_reads(reads: DataFrame) -> DataFrame:
    """Reads (``file_id, run_id, lane, mate, read_idx`` and the four fields), one per pair_id and file.

    A pair_id repeated within one file counts once, with its lowest read_idx
    (``min`` over a struct keyed by read_idx, so no window and no skew on a file).
    """
    r = reads.withColumn("pair_id", pair_id("name1"))
    first = r.groupBy("file_id", "run_id", "lane", "mate", "pair_id").agg(
        F.min(F.struct("read_idx", "name1", "seq", "name2", "phred")).alias("r"))
    return first.select("file_id", "run_id", "lane", "mate", "pair_id", "r.*")


def _side(m: DataFrame, mate: int) -> DataFrame:
    cols = ["file_id", "read_idx", "name1", "seq", "name2", "phred"]
    return m.where(F.col("mate") == mate).select(
        "run_id", "lane", "pair_id", *[F.col(c).alias(f"{c}{mate}") for c in cols])


def pairs(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per mate pair with both mates' fields suffixed 1 and 2."""
    return pair_up(mate_reads(records, files))


def pair_up(mates: DataFrame) -> DataFrame:
    """``mates`` (see ``first_reads``) side by side, for pairs that have both."""
    return _side(mates, 1).join(_side(mates, 2), ["run_id", "lane", "pair_id"])


def pairs_of(mate1: DataFrame, mate2: DataFrame) -> DataFrame:
    """Pairs between two tables of reads (``file, read_idx`` and the four fields): ``pair_id`` and both mates' fields.

    A pair_id repeated within a table counts once, with its first read.
    """
    def side(reads: DataFrame, mate: int) -> DataFrame:
        first = reads.groupBy(pair_id("name1").alias("pair_id")).agg(F.min(F.struct("file", "read_idx", *FIELDS)).alias("r"))
        return first.select("pair_id", *[F.col(f"r.{c}").alias(f"{c}{mate}") for c in FIELDS])

    return side(mate1, 1).join(side(mate2, 2), "pair_id")


def interleaved() -> Column:
    """Both mates' records as eight lines of text."""
    return F.concat_ws("\n", *[f"{c}{mate}" for mate in (1, 2) for c in FIELDS])


def interleave(records: DataFrame, files: DataFrame) -> DataFrame:
    """Eight-line interleaved record per pair: ``run_id, lane, pair_id, value``."""
    return pairs(records, files).select("run_id", "lane", "pair_id", interleaved().alias("value"))


def orphans(records: DataFrame, files: DataFrame) -> DataFrame:
    """Reads of mate files whose pair_id has no read in the other mate's file of the same run and lane."""
    m = mate_reads(records, files)
    key = ["run_id", "lane", "pair_id"]
    present = m.groupBy(*key).agg(F.collect_set("mate").alias("_mates"))
    return m.join(present, key).where(F.size("_mates") < 2) \
        .select("run_id", "lane", "mate", "pair_id", "file_id", "read_idx")


def trim_pairs_sync(records: DataFrame, files: DataFrame, min_len: int = 36) -> DataFrame:
    """Standard trailing trim of both mates; status says which mates reach ``min_len``."""
    p = pairs(records, files)
    l1 = standard_prefix_len("phred1").cast("int")
    l2 = standard_prefix_len("phred2").cast("int")
    p = p.withColumns({"len1": l1, "len2": l2})
    s1, s2 = F.col("len1") >= min_len, F.col("len2") >= min_len
    status = F.when(s1 & s2, "both").when(s1, "mate1_only").when(s2, "mate2_only").otherwise("dropped")
    return p.withColumn("status", status)


def drop_filtered(records: DataFrame, files: DataFrame) -> DataFrame:
    """Remove reads flagged by the chastity filter; in mate files a flagged read drops its whole pair."""
    flagged = header_columns("name1")["filtered"]
    r = records.withColumn("_flagged", F.coalesce(flagged, F.lit(False)))
    bad_pairs = mate_reads(records, files).where(flagged).select("run_id", "lane", "pair_id").distinct()
    mates = latest_deliveries(files).where(F.col("mate").isin(1, 2)).select("file_id", "run_id", "lane")
    r = r.where(~F.col("_flagged")).join(mates, "file_id", "left").withColumn("pair_id", pair_id("name1"))
    kept = r.join(bad_pairs, ["run_id", "lane", "pair_id"], "left_anti")
    return kept.select("file_id", "read_idx", "name1")
