"""Read-name parsing for the two common instrument header forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Form 1: I:R:F:L:T:X:Y M:Y|N:C:IDX (instrument, run, flowcell, lane, tile, x, y, mate, filter, control, index).
FORM1 = r"^([^: ]+):([^: ]+):([^: ]+):(\d+):(\d+):(\d+):(\d+) (\d+):([YN]):(\d+):([^: ]*)$"
# Form 2: I_R:L:T:X:Y#IDX/M (instrument, run, lane, tile, x, y, index, mate).
FORM2 = r"^([^: ]+)_([^_: ]+):(\d+):(\d+):(\d+):(\d+)#([^/ ]*)/(\d+)$"


def header_columns(name1) -> dict[str, Column]:
    """Parsed header columns by name: instrument, run_no, flowcell, lane, tile, x, y, mate, filtered, index."""
    name1 = F.col(name1) if isinstance(name1, str) else name1
    h = F.when(name1.startswith("@"), name1.substr(F.lit(2), F.lit(1 << 30))).otherwise(name1)
    f1 = h.rlike(FORM1)
    f2 = ~f1 & h.rlike(FORM2)

    def g(pattern: str, idx: int) -> Column:
        return F.regexp_extract(h, pattern, idx)

    def pick(i1, i2, cast=None) -> Column:
        v = F.when(f1, g(FORM1, i1))
        if i2 is not None:
            v = v.when(f2, g(FORM2, i2))
        return v.try_cast(cast) if cast else v

    return {
        "instrument": pick(1, 1),
        "run_no": pick(2, 2),
        "flowcell": pick(3, None),
        "lane": pick(4, 3, "int"),
        "tile": pick(5, 4, "int"),
        "x": pick(6, 5, "int"),
        "y": pick(7, 6, "int"),
        "mate": pick(8, 8, "int"),
        "filtered": F.when(f1, g(FORM1, 9) == "Y"),
        "index": pick(11, 7),
    }


def header_fields(name1) -> list[Column]:
    """All parsed header columns, aliased, in their usual order."""
    return [c.alias(n) for n, c in header_columns(name1).items()]


def pair_id(name1) -> Column:
    """First blank-separated token of the name without '@' and without a final /1 or /2."""
    name1 = F.col(name1) if isinstance(name1, str) else name1
    token = F.split(name1, " ", 2).getItem(0)
    token = F.when(token.startswith("@"), token.substr(F.lit(2), F.lit(1 << 30))).otherwise(token)
    return F.regexp_replace(token, "/[12]$", "")
