"""Quality decoding, encoding detection and quality-driven trims and filters.

The quality offset of a file is the run's recorded ``qual_offset`` when known,
else the offset detected from the file's characters, else 33.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readsmith.functions import ship_with_udfs
from readsmith.functions.quality import codes, detect_offset, score_sum, scores
from readsmith.operators.delivery import unique_files

ship_with_udfs(__name__)


def char_extremes(records: DataFrame) -> DataFrame:
    """Per file: smallest and largest quality code point over non-empty quality strings."""
    c = codes("phred")
    return records.where(F.length("phred") > 0).groupBy("file_id").agg(
        F.min(F.array_min(c)).cast("int").alias("min_char"),
        F.max(F.array_max(c)).cast("int").alias("max_char"))


def recorded_offsets(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per delivered file: the run's recorded quality offset (may be NULL)."""
    return unique_files(files).select("file_id", "run_id") \
        .join(runs.select("run_id", "qual_offset"), "run_id", "left") \
        .select("file_id", F.col("qual_offset").cast("int").alias("recorded"))


def phred_offset_detect(records: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per file: extreme characters, detected and recorded offsets, and whether they conflict."""
    ext = char_extremes(records).withColumn("detected", detect_offset("min_char", "max_char"))
    out = ext.join(recorded_offsets(files, runs), "file_id", "left")
    conflict = F.coalesce(F.col("detected").isNotNull() & F.col("recorded").isNotNull()
                          & (F.col("detected") != F.col("recorded")), F.lit(False))
    return out.select("file_id", "min_char", "max_char", "detected", "recorded", conflict.alias("conflict"))


def file_offsets(records: DataFrame, files: DataFrame, runs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per file with records: the offset used to decode qualities.

    Encodings are detected only for files whose run records no offset.  When the
    lines table is given, those files are found from it (a cheap per-file
    aggregate) and the detection pass is restricted to them, so files with a
    recorded offset are parsed only once.
    """
    recorded = recorded_offsets(files, runs)
    # Spark filters the lines themselves by this table: unless broadcast, all lines of a file would meet in one task.
    known = F.broadcast(recorded.where(F.col("recorded").isNotNull()))
    ids = records.select("file_id").distinct() if lines is None else lines.select("file_id").distinct()
    unknown = F.broadcast(ids.join(known, "file_id", "left_anti"))  # a row per file
    to_detect = records
    if lines is not None:
        to_detect = records.join(unknown, "file_id", "left_semi")
    c = codes("phred")
    nonempty = F.length("phred") > 0
    ext = to_detect.groupBy("file_id").agg(
        F.min(F.when(nonempty, F.array_min(c))).cast("int").alias("min_char"),
        F.max(F.when(nonempty, F.array_max(c))).cast("int").alias("max_char"))
    detected = ext.select("file_id", detect_offset("min_char", "max_char").alias("detected"))
    out = ids.join(known, "file_id", "left").join(detected, "file_id", "left")
    return out.select("file_id", F.coalesce("recorded", "detected", F.lit(33)).cast("int").alias("offset"))


def with_offsets(records: DataFrame, files: DataFrame, runs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Records with an ``offset`` column.

    The offsets, a row per file, are broadcast: shuffled by file, all records of a large file would meet in one task.
    """
    return records.join(F.broadcast(file_offsets(records, files, runs, lines)), "file_id")


# Printable quality characters '!' (33) to '~' (126) and their Phred+64 -> Phred+33 images.
_PRINTABLE = "".join(chr(c) for c in range(33, 127))
_SHIFTED = "".join(chr(max(c - 31, 33)) for c in range(33, 127))


def to_phred33(records_with_offset: DataFrame) -> DataFrame:
    """Re-encode Phred+64 quality strings as Phred+33 (below '!' becomes '!').

    Printable strings go through one ``translate``; anything else falls back to
    per-character arithmetic.
    """
    phred = F.col("phred")
    slow = F.array_join(F.transform(codes(phred), lambda c: F.chr(F.greatest(c - 31, F.lit(33)))), "")
    shifted = F.when(phred.rlike("^[!-~]*$"), F.translate(phred, _PRINTABLE, _SHIFTED)).otherwise(slow)
    return records_with_offset.withColumn("phred", F.when(F.col("offset") == 64, shifted).otherwise(phred))


def _low_class(offset: int, threshold: int) -> str:
    return "[\\x{0}-\\x{%X}]" % (offset + threshold - 1)


def _run_lengths(phred: Column, offset: Column, threshold: int) -> tuple[Column, Column]:
    """Lengths of the low-quality run at the start, and at the end of what remains."""
    def by_regex(off: int):
        cls = _low_class(off, threshold)
        lead = F.length(F.regexp_extract(phred, "^" + cls + "*", 0))
        rest = phred.substr(lead + 1, F.lit(1 << 30))
        trail = F.length(F.regexp_extract(F.reverse(rest), "^" + cls + "*", 0))
        return lead, trail

    ok = F.transform(scores(phred, offset), lambda q: q >= threshold)
    first_ok = F.array_position(ok, True)
    g_lead = F.when(first_ok == 0, F.length(phred)).otherwise(first_ok - 1)
    last_ok = F.array_position(F.reverse(ok), True)
    g_trail = F.when(first_ok == 0, F.lit(0)).otherwise(last_ok - 1)
    l33, t33 = by_regex(33)
    l64, t64 = by_regex(64)
    lead = F.when(offset == 33, l33).when(offset == 64, l64).otherwise(g_lead)
    trail = F.when(offset == 33, t33).when(offset == 64, t64).otherwise(g_trail)
    return lead, trail


def quality_end_trim(records_with_offset: DataFrame, leading: int = 3, trailing: int = 3) -> DataFrame:
    """Remove bases from the start while q < ``leading``, then from the end while q < ``trailing``."""
    phred, off = F.col("phred"), F.col("offset")
    lead, _ = _run_lengths(phred, off, leading)
    df = records_with_offset.withColumn("_lead", lead)
    rest = F.col("phred").substr(F.col("_lead") + 1, F.lit(1 << 30))
    _, trail = _run_lengths(rest, off, trailing)
    df = df.withColumn("_trail", trail)
    keep = F.length("phred") - F.col("_lead") - F.col("_trail")
    return df.withColumns({
        "seq": F.col("seq").substr(F.col("_lead") + 1, keep),
        "phred": F.col("phred").substr(F.col("_lead") + 1, keep),
    }).drop("_lead", "_trail")


def window_cuts(phred: pd.Series, offset: pd.Series, window: int, threshold: int) -> np.ndarray:
    """For each quality string, the bases before its first window whose mean is below ``threshold``.

    A string shorter than ``window`` is one window.  All strings stand in one row of running sums, so the cost is
    linear in their letters.
    """
    n = phred.str.len().to_numpy(dtype=np.int64)
    end = np.cumsum(n)
    start = end - n
    codes = np.frombuffer("".join(phred).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(codes - np.repeat(offset.to_numpy(dtype=np.int64), n))])
    sums = total[window:] - total[:-window]
    low = np.flatnonzero((sums < window * threshold) & (np.arange(len(sums)) + window <= np.repeat(end, n)[:len(sums)]))
    first = np.append(low, len(codes))[np.searchsorted(low, start)]
    whole = np.where(total[end] - total[start] >= threshold * n, n, 0)
    return np.where(n < window, whole, np.minimum(first, end) - start)


def sliding_window_cut(phred: Column, offset: Column, window: int, threshold: int) -> Column:
    """Kept length under a sliding-window trim of width ``window`` and mean ``threshold``.

    It is declared non-deterministic so that Spark evaluates it, and the trims before it, once per read: a filter
    on the trimmed length would otherwise be moved below them and repeat them all.
    """
    @F.pandas_udf("int")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, offsets in batches:
            yield pd.Series(window_cuts(texts.fillna(""), offsets.fillna(33), window, threshold), dtype="Int32").mask(texts.isna())

    return cut.asNondeterministic()(phred, offset)


def sliding_window_trim(records_with_offset: DataFrame, window: int = 4, threshold: int = 15) -> DataFrame:
    """Cut each read at the first window whose mean quality is below ``threshold``."""
    df = records_with_offset.withColumn("_k", sliding_window_cut(F.col("phred"), F.col("offset"), window, threshold))
    return df.withColumns({"seq": F.col("seq").substr(F.lit(1), F.col("_k")),
                           "phred": F.col("phred").substr(F.lit(1), F.col("_k"))}).drop("_k")


def mean_quality(phred: Column, offset: Column) -> Column:
    """Mean decoded quality as a double; NULL for an empty read."""
    n = F.length(phred)
    return F.when(n > 0, score_sum(phred, offset).cast("double") / n)


def avg_quality_filter(records_with_offset: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Keep non-empty reads whose mean decoded quality is at least ``threshold``."""
    return records_with_offset.select("file_id", "read_idx", mean_quality(F.col("phred"), F.col("offset")).alias("mean_q")) \
        .where(F.col("mean_q") >= threshold)
