"""FASTQ records from a table of lines ``(file_id, line_no, line)``.

Records are four consecutive lines, so a record is keyed by
``(file_id, line_no div 4)`` and assembled with one hash aggregation.  Repeated
copies of a line carry the same text, so ``max`` over a position collapses them
without a separate de-duplication shuffle, and partial aggregation runs map-side.
The shuffle key is the record, not the file, so a file holding a large share of
all lines still spreads over every task.

Empty lines after a file's last non-empty line are ignored: a per-file maximum,
combined map-side, gives that line number and is broadcast back (one row per
file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("name1", "seq", "name2", "phred")
REASONS = ("short_record", "bad_header", "bad_separator", "length_mismatch")


def strip_cr(line) -> Column:
    """Remove one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def clean_lines(lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, line)`` with one trailing carriage return removed."""
    return lines.select("file_id", "line_no", strip_cr("line").alias("line"))


def parse_fastq_lines(lines: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """One row per four-line record, valid or not.

    Columns: ``file_id, read_idx, name1, seq, name2, phred, valid, reason``.
    ``reason`` is the first of short_record, bad_header, bad_separator,
    length_mismatch that applies, NULL for a valid record.  ``last`` gives each file's last
    non-empty line (``file_id, _last``) where it is known, which saves a scan.
    """
    clean = clean_lines(lines)
    pos = F.col("line_no") % 4
    grouped = clean.groupBy("file_id", F.expr("line_no div 4").alias("read_idx")).agg(
        *[F.max(F.when(pos == i, F.col("line"))).alias(name) for i, name in enumerate(FIELDS)])
    # Per-file last non-empty line: combined map-side to one row per file and task, so its
    # shuffle is tiny.  It is broadcast back: shuffled by file, a large file would be one task.
    if last is None:
        last = clean.where(F.col("line") != "").groupBy("file_id").agg(F.max("line_no").alias("_last"))
    rec = grouped.join(F.broadcast(last), "file_id").where(F.col("read_idx") * 4 <= F.col("_last"))
    fields = [F.when(F.col("read_idx") * 4 + i <= F.col("_last"), F.col(name)).alias(name)
              for i, name in enumerate(FIELDS)]
    rec = rec.select("file_id", "read_idx", *fields)
    reason = (
        F.when(F.col("name1").isNull() | F.col("seq").isNull() | F.col("name2").isNull() | F.col("phred").isNull(),
               F.lit("short_record"))
        .when(~F.col("name1").startswith("@"), F.lit("bad_header"))
        .when(~F.col("name2").startswith("+"), F.lit("bad_separator"))
        .when(F.length("seq") != F.length("phred"), F.lit("length_mismatch"))
    )
    return rec.select("file_id", "read_idx", *FIELDS, reason.isNull().alias("valid"), reason.alias("reason"))


def valid_records(lines: DataFrame) -> DataFrame:
    """Well-formed records only: ``file_id, read_idx, name1, seq, name2, phred``."""
    return parse_fastq_lines(lines).where("valid").select("file_id", "read_idx", *FIELDS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with repeated copies collapsed (copies share ``file_id`` and ``line_no``)."""
    return lines.groupBy("file_id", "line_no").agg(F.max("line").alias("line"))
