"""Trims and trim reports over a records table ``(file_id, read_idx, name1, seq, name2, phred)``.

Every function is a projection or an aggregation of built-in expressions: no
Python runs per row and a trim never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readsmith.functions import trims as T
from readsmith.functions.patterns import DEFAULT_BAD_SCORES, unique_chars


def compat_trims(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Both compat trims: ``file_id, read_idx, seq, trailing, leading``."""
    return records.select(
        "file_id", "read_idx", "seq",
        T.compat_trailing("seq", "phred", bad).alias("trailing"),
        T.compat_leading("seq", "phred", bad).alias("leading"),
    )


def compat_compare(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Original beside both compat trims: ``original, leadingTrim, trailingTrim`` plus keys."""
    return records.select(
        "file_id", "read_idx", F.col("seq").alias("original"),
        T.compat_leading("seq", "phred", bad).alias("leadingTrim"),
        T.compat_trailing("seq", "phred", bad).alias("trailingTrim"),
    )


def compat_trim_reads(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Replace ``seq`` by its compat trailing trim; ``phred`` is left whole, as the original does."""
    return records.withColumn("seq", T.compat_trailing("seq", "phred", bad))


def standard_trailing(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Cut ``seq`` and ``phred`` to the longest prefix of ``phred`` without a bad score."""
    k = T.standard_prefix_len("phred", bad)
    return records.withColumn("_k", k).withColumns(
        {"seq": T.prefix("seq", "_k"), "phred": T.prefix("phred", "_k")}).drop("_k")


def standard_leading(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Cut ``seq`` and ``phred`` to the longest suffix of ``phred`` without a bad score."""
    return records.withColumns({"seq": T.after_last_bad("seq", "phred", bad),
                                "phred": T.after_last_bad("phred", "phred", bad)})


def standard_compare(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Original beside its standard leading and trailing trims, with kept lengths."""
    lead = T.standard_suffix_len("phred", bad)
    trail = T.standard_prefix_len("phred", bad)
    return records.select(
        "file_id", "read_idx", "seq", "phred", lead.alias("leading_kept"), trail.alias("trailing_kept"),
    ).select(
        "file_id", "read_idx", F.col("seq").alias("original"),
        F.col("seq").substr(F.length("phred") - F.col("leading_kept") + 1, F.lit(1 << 30)).alias("leadingTrim"),
        T.prefix("seq", "trailing_kept").alias("trailingTrim"),
        F.col("leading_kept").cast("int"), F.col("trailing_kept").cast("int"),
    )


def trim_summary(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Per file: reads, bases in, bases kept by the compat and the standard trailing trim."""
    k = T.standard_prefix_len("phred", bad)
    n = F.length("seq")
    return records.select(
        "file_id", n.alias("n"), T.compat_trailing_cut("seq", "phred", bad).alias("kc"), k.alias("ks"),
    ).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("reads"),
        F.sum("n").cast("long").alias("bases_in"),
        F.sum("kc").cast("long").alias("kept_compat"),
        F.sum("ks").cast("long").alias("kept_standard"),
        F.count(F.when((F.col("ks") == 0) & (F.col("n") > 0), 1)).alias("emptied_standard"),
        F.count(F.when(F.col("ks") < F.col("n"), 1)).alias("touched_standard"),
    )


def bad_score_census(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Per file and bad character: occurrences, reads containing it, reads starting with it.

    One aggregation computes all counters, then an unpivot spreads them to one row
    per character, so zero counts appear without a cross join.
    """
    chars = unique_chars(bad)
    aggs = []
    for i, ch in enumerate(chars):
        occ = F.length("phred") - F.length(F.replace(F.col("phred"), F.lit(ch), F.lit("")))
        aggs += [
            F.sum(occ).cast("long").alias(f"o{i}"),
            F.count(F.when(F.instr("phred", ch) > 0, 1)).alias(f"r{i}"),
            F.count(F.when(F.col("phred").startswith(ch), 1)).alias(f"s{i}"),
        ]
    per_file = records.groupBy("file_id").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(ch).alias("ch"), F.col(f"o{i}").alias("occurrences"),
                                 F.col(f"r{i}").alias("reads"), F.col(f"s{i}").alias("at_start"))
                        for i, ch in enumerate(chars)])
    return per_file.select("file_id", F.inline(entries))


def trimmed_length_distribution(records: DataFrame, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Per file and standard-trimmed length, the number of reads."""
    return records.groupBy("file_id", T.standard_prefix_len("phred", bad).cast("int").alias("length")) \
        .agg(F.count(F.lit(1)).alias("reads"))


def min_length_filter(records: DataFrame, min_len: int = 36, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Standard trailing trim, then keep reads of at least ``min_len`` bases."""
    trimmed = standard_trailing(records, bad)
    return trimmed.where(F.length("seq") >= min_len).select(
        "file_id", "read_idx", "name1", "seq", "phred", F.length("seq").cast("int").alias("length"))


def crop(records: DataFrame, head: int = 10, max_len: int = 50) -> DataFrame:
    """Drop ``head`` leading bases, then keep at most ``max_len`` bases."""
    return records.select(
        "file_id", "read_idx",
        F.col("seq").substr(head + 1, max_len).alias("seq"),
        F.col("phred").substr(head + 1, max_len).alias("phred"),
    )


def preview(records: DataFrame, n: int = 10, bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """The first ``n`` reads by ``(file_id, read_idx)`` beside both compat trims (a top-k)."""
    first = records.where(F.col("seq").isNotNull() & F.col("phred").isNotNull()) \
        .orderBy("file_id", "read_idx").limit(n)
    return compat_compare(first, bad)


def sampled_preview(records: DataFrame, fraction: float = 0.01, seed: int = 17,
                    bad: str = DEFAULT_BAD_SCORES) -> DataFrame:
    """Both compat trims on an independent Bernoulli sample of the reads.

    Each read is kept when a hash of its key and the seed falls below
    ``fraction``, so the sample is reproducible for a fixed seed regardless of
    partitioning or task retries.
    """
    u = (F.xxhash64("file_id", "read_idx", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53))
    return compat_compare(records.where(u < fraction), bad)
