"""FASTQ text files: scans and sink.

* ``read_fastq_compat`` frames records exactly as the original trimmer does:
  the text is split on a line feed followed by ``@`` (so every header but a
  file's first loses its ``@``), and lines 0 to 3 of each piece are the fields.
  A quality line that starts with ``@`` therefore breaks its record, which
  raises an error, as does a missing or empty quality line.
* ``read_fastq`` (standard) is splittable and correct for any quality line: each
  input split counts its lines, a running count over the small per-split table
  gives each split's first line number, and records are then grouped by
  ``(file, line_no div 4)`` exactly as for the lines table.  Task memory is
  independent of file size; a gzip file is one split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readsmith.sources.fastq_lines import FIELDS, parse_fastq_lines, strip_cr
from readsmith.tables import checkpointed, path_exists


def read_fastq_compat(spark: SparkSession, paths) -> DataFrame:
    """Reads as the original scanner produces them: ``name1, seq, name2, phred``."""
    raw = spark.read.text(paths, lineSep="\n@")
    parts = F.split("value", "\n", -1)
    cols = [F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(FIELDS)]
    rec = raw.select(*cols)
    bad = F.col("phred").isNull() | (F.col("phred") == "")
    # A filter, so that the check also runs when the quality column is not read.
    return rec.where(F.when(bad, F.raise_error(F.lit("FASTQ record without a quality line")).cast("boolean")).otherwise(F.lit(True)))


def _lines_and_splits(spark: SparkSession, paths, keep: list[str], through: bool = False) -> tuple[DataFrame, DataFrame]:
    """The text lines, and for each input split its file and the number of lines before it.

    It also has a number for each file, ``_file``, and the line number of the split's last non-empty line, ``_last``.
    The split table is stored at once: it is small, and joins with it need its true size.
    """
    numbered_as_one = keep if through else ["file_path"]
    raw = spark.read.text(paths, lineSep="\n").select(
        *keep, F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"))
    splits = raw.groupBy("file_path", "file", "block", *(keep if through else [])).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_id0"), F.max(F.when(strip_cr("line") != "", F.col("_id"))).alias("_end"))
    w = Window.partitionBy(*numbered_as_one).orderBy("file_path", "block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumns({"_first": F.coalesce(F.sum("_n").over(w), F.lit(0)), "_file": F.min("_id0").over(Window.partitionBy("file_path"))})
    return raw, checkpointed(splits.withColumn("_last", F.col("_first") + F.col("_end") - F.col("_id0")))


def numbered_lines(spark: SparkSession, paths, keep: list[str] | None = None, through: bool = False) -> DataFrame:
    """Every line of the input files with its 0-based line number: ``file_path, file, line_no, line``.

    ``keep`` names partition columns discovered from the folder layout to carry along.
    With ``through``, numbers run on from file to file, in path order, within equal ``keep`` columns.
    """
    keep = keep or []
    return _number(*_lines_and_splits(spark, paths, keep, through), keep)


def read_four_line_records(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Records as they stand in a folder of FASTQ text partitioned by ``key``: ``key, read_idx`` and the four fields.

    Every four lines are a record, empty ones included, so empty reads come back as they were written.
    """
    lines = numbered_lines(spark, path, [key], through=True)
    fields = [F.max(F.when(F.col("line_no") % 4 == i, F.col("line"))).alias(name) for i, name in enumerate(FIELDS)]
    return lines.groupBy(key, F.expr("line_no div 4").alias("read_idx")).agg(*fields)


def _number(raw: DataFrame, splits: DataFrame, keep: list[str]) -> DataFrame:
    firsts = F.broadcast(splits.select("file_path", "block", "_file", "_first", "_id0"))  # shuffled, a gzip file would be one task
    return raw.join(firsts, ["file_path", "block"]).select(
        *keep, "file_path", "file", (F.col("_first") + F.col("_id") - F.col("_id0")).alias("line_no"), "line")


def read_fastq(spark: SparkSession, paths) -> DataFrame:
    """Standard scan: ``file, read_idx, name1, seq, name2, phred, valid, reason``.

    ``file`` is the file name without its folder.
    """
    raw, splits = _lines_and_splits(spark, paths, [])
    files = splits.groupBy(F.col("_file").alias("file_id"), "file").agg(F.max("_last").alias("_last"))
    lines = _number(raw, splits, ["_file"]).select(F.col("_file").alias("file_id"), "line_no", "line")
    # Dealt out by record first: else the task that reads a gzip file would sort all of its lines to put records together.
    lines = lines.repartition("file_id", F.expr("line_no div 4"))
    parsed = parse_fastq_lines(lines, files.select("file_id", "_last"))
    return parsed.join(F.broadcast(files.select("file_id", "file")), "file_id").select("file", "read_idx", *FIELDS, "valid", "reason")


def format_fastq(df: DataFrame, terminator: str = "") -> DataFrame:
    """One four-line text record per read in column ``value``; a NULL field raises."""
    null = F.col("name1").isNull() | F.col("seq").isNull() | F.col("name2").isNull() | F.col("phred").isNull()
    value = F.concat_ws("\n", *FIELDS, F.lit(terminator)) if terminator else F.concat_ws("\n", *FIELDS)
    return df.select(F.when(null, F.raise_error(F.lit("FASTQ record with a missing field"))).otherwise(value)
                     .alias("value"))


def write_fastq(df: DataFrame, path: str, order_by: list | None = None, compression: str | None = None) -> None:
    """Write records as FASTQ part files; fails if ``path`` exists.

    With ``order_by`` the output is range-partitioned and sorted, so the part
    files, read in name order, hold the records in that order.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    if order_by:
        df = df.orderBy(*order_by)
    writer = format_fastq(df).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
