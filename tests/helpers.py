import math

import numpy as np
import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in list(v))
    if isinstance(v, np.generic):
        return norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.value
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df, cols=None):
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return sorted((tuple(norm(x) for x in r) for r in pdf[cols].itertuples(index=False)), key=repr)


def expected(dicts, cols):
    return sorted((tuple(norm(d[c]) for c in cols) for d in dicts), key=repr)


def assert_same(df, dicts, cols=None):
    cols = cols or df.columns
    got = rows_of(df, cols)
    exp = expected(dicts, cols)
    if got != exp:
        gs, es = set(got), set(exp)
        extra = [r for r in got if r not in es][:5]
        missing = [r for r in exp if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; extra={extra} missing={missing}")
