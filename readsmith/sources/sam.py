"""SAM alignments from text lines ``(sam_id, line_no, line)``.

Fields are split with built-in functions and numbers are converted with
``try_cast``, so a malformed line becomes a quarantined row instead of a failed
job.  Optional tags become a ``map<string,string>`` keyed by tag name; when a
tag repeats, the first copy wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readsmith.sources.fastq_text import numbered_lines

SAM_COLUMNS = ["sam_id", "line_no", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen",
               "seq", "qual", "tags"]
_INT_FIELDS = {"flag": (2, "int"), "pos": (4, "long"), "mapq": (5, "int"), "pnext": (8, "long"), "tlen": (9, "long")}
_TEXT_FIELDS = {"qname": 1, "rname": 3, "cigar": 6, "rnext": 7, "seq": 10, "qual": 11}


def read_sam_lines(spark: SparkSession, paths) -> DataFrame:
    """Lines of SAM files (a file, a folder or a glob, plain or gzip): ``sam_id`` (the file's path), ``line_no, line``."""
    return numbered_lines(spark, paths).select(F.col("file_path").alias("sam_id"), "line_no", "line")


def read_sam_folders(spark: SparkSession, path: str) -> DataFrame:
    """Lines of SAM text kept in a folder ``sam_id=<number>`` for each file: ``sam_id, line_no, line``."""
    return numbered_lines(spark, path, ["sam_id"], through=True).select(F.col("sam_id").cast("long").alias("sam_id"), "line_no", "line")


def _split(lines: DataFrame) -> DataFrame:
    body = lines.where(~F.col("line").startswith("@") & (F.col("line") != ""))
    return body.select("sam_id", "line_no", "line", F.split("line", "\t", -1).alias("f"))


def _tags(f):
    raw = F.slice(f, F.lit(12), F.size(f))
    entries = F.transform(F.filter(raw, lambda t: F.size(F.split(t, ":", 3)) == 3),
                          lambda t: F.struct(F.split(t, ":", 3).getItem(0).alias("key"),
                                             F.split(t, ":", 3).getItem(2).alias("value")))
    first = F.filter(entries, lambda e, i: ~F.array_contains(
        F.transform(F.slice(entries, 1, i), lambda x: x["key"]), e["key"]))
    return F.map_from_entries(first)


def _typed(f):
    cols = {}
    for name, idx in _TEXT_FIELDS.items():
        cols[name] = F.try_element_at(f, F.lit(idx))
    for name, (idx, typ) in _INT_FIELDS.items():
        v = F.try_element_at(f, F.lit(idx))
        cols[name] = F.when(v.rlike(r"^[+-]?\d+$"), v.try_cast(typ))
    return cols


def parse_sam(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split SAM lines into ``(alignments, quarantine)``.

    ``quarantine`` holds ``sam_id, line_no, line, reason`` for lines with fewer than
    11 fields or a non-integer numeric field.
    """
    s = _split(lines)
    typed = s.select("sam_id", "line_no", "line", "f", *[c.alias(n) for n, c in _typed(F.col("f")).items()])
    bad_num = F.col("flag").isNull() | F.col("pos").isNull() | F.col("mapq").isNull() | \
        F.col("pnext").isNull() | F.col("tlen").isNull()
    reason = F.when(F.size("f") < 11, F.lit("too_few_fields")).when(bad_num, F.lit("bad_number"))
    typed = typed.withColumn("_reason", reason)
    good = typed.where(F.col("_reason").isNull()).withColumn("tags", _tags(F.col("f"))).select(*SAM_COLUMNS)
    quarantine = typed.where(F.col("_reason").isNotNull()).select("sam_id", "line_no", "line",
                                                                  F.col("_reason").alias("reason"))
    return good, quarantine


def alignments(lines: DataFrame) -> DataFrame:
    """Well-formed alignment records only."""
    return parse_sam(lines)[0]


def header_contigs(lines: DataFrame) -> DataFrame:
    """``@SQ`` lines: ``sam_id, line_no, contig, length`` (every @SQ line, repeats included)."""
    sq = lines.where(F.col("line").startswith("@SQ")).select("sam_id", "line_no", "line", F.split("line", "\t").alias("f"))

    def field(tag):
        hit = F.filter("f", lambda x: x.startswith(tag + ":"))
        return F.try_element_at(hit, F.lit(1)).substr(F.lit(len(tag) + 2), F.length("line"))

    return sq.select("sam_id", "line_no", field("SN").alias("contig"),
                     F.when(field("LN").rlike(r"^\d+$"), field("LN").try_cast("long")).alias("length"))
