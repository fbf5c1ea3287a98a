"""Cut-point searches that need per-read numeric scans: maximum-information trimming and
palindrome (mate-overlap) clipping of adapter read-through.

Both run as small vectorised helpers on Arrow batches; Spark does the joins
(offsets, mates, adapters) and the shuffles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readsmith.functions import ship_with_udfs
from readsmith.operators.overlaps import fragment_length

ship_with_udfs(__name__)

def max_info_length(phred: str, offset: int, target: int = 40, strictness: float = 0.5) -> int:
    """Prefix length ``l`` maximising ``(1 - s) * (ln l + ln sigmoid(l - target)) + s * sum(ln(1 - p_i))``.

    ``p_i = 10 ** (-q_i / 10)`` is the error probability of base ``i``, 0.9 at most, so
    that one base of quality 0 costs a good read little.  Returns 0 for an empty read.
    """
    if not phred:
        return 0
    q = np.frombuffer(phred.encode("utf-32-le"), dtype=np.uint32).astype(np.float64) - offset
    p = np.power(10.0, -np.clip(q, 0, None) / 10.0)
    log_ok = np.log1p(-np.minimum(p, 0.9))
    l = np.arange(1, len(q) + 1, dtype=np.float64)
    length_term = np.log(l) - np.logaddexp(0.0, target - l)
    score = (1 - strictness) * length_term + strictness * np.cumsum(log_ok)
    return int(np.argmax(score) + 1)


@F.pandas_udf(T.IntegerType())
def max_info_udf(phreds: pd.Series, offsets: pd.Series) -> pd.Series:
    return pd.Series([max_info_length(p, int(o)) for p, o in zip(phreds, offsets)], dtype="Int32")


def max_info_trim(records_with_offset: DataFrame) -> DataFrame:
    """Cut each read at its maximum-information length: ``file_id, read_idx, seq, phred, kept``."""
    df = records_with_offset.withColumn("kept", max_info_udf(F.col("phred"), F.col("offset")))
    return df.select("file_id", "read_idx", F.col("seq").substr(F.lit(1), F.col("kept")).alias("seq"),
                     F.col("phred").substr(F.lit(1), F.col("kept")).alias("phred"), "kept")


def palindrome_clip(pairs_df: DataFrame, adapter_of_file: DataFrame) -> DataFrame:
    """Clip both mates of read-through pairs to the insert length.

    ``pairs_df`` has both mates' fields suffixed 1 and 2; output:
    ``run_id, lane, pair_id, fragment, seq1, phred1, seq2, phred2``.
    """
    ad = adapter_of_file.select(F.col("file_id").alias("file_id1"), F.col("adapter"))
    p = pairs_df.join(ad, "file_id1", "left").withColumn("fragment", fragment_length("seq1", F.translate(F.upper("seq2"), "ACGT", "TGCA"), "adapter"))
    cut = F.coalesce("fragment", F.greatest(F.length("seq1"), F.length("seq2")))
    return p.select("run_id", "lane", "pair_id", "fragment",
                    *[F.col(f"{c}{i}").substr(F.lit(1), cut).alias(f"{c}{i}") for i in (1, 2) for c in ("seq", "phred")])
