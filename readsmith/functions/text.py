"""Text normalisation that Spark has no built-in function for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readsmith.functions import ship_with_udfs

ship_with_udfs(__name__)


def _normalise(s):
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip().lower()


@F.pandas_udf(T.StringType())
def sample_key(names: pd.Series) -> pd.Series:
    """Comparable sample name: Unicode NFKC, outer white space removed, full lower-casing."""
    return names.map(_normalise)
