"""Hand-built inputs with the awkward cases: made-up reads written for these tests."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from readsmith.functions import trims as T
from readsmith.sources.fastq_lines import parse_fastq_lines
from tests import brute as B
from tests.helpers import rows_of

# (seq, phred, trailing compat, leading compat, trailing standard, leading standard)
VECTORS = [
    ("ACGTACGT", "IIIIIIII", "ACGTACGT", "CGTACGT", "ACGTACGT", "ACGTACGT"),
    ("ACGTACGT", "III#IIII", "ACG", "   ACGT", "ACG", "ACGT"),
    ("ACGTACGT", "II!II&II", "AC", "     GT", "AC", "GT"),
    ("ACGTACGT", "#IIIIIII", "ACGTACGT", "CGTACGT", "", "CGTACGT"),
    ("ACGTACGT", "#II#IIII", "ACGTACGT", "   ACGT", "", "ACGT"),
    ("ACGTACGT", "#I#I!III", "ACGT", "    CGT", "", "CGT"),
    ("ACGTACGT", "I$IIIIII", "A", " GTACGT", "A", "GTACGT"),
    ("ACGTACGT", "IIIIIII%", "ACGTACG", "       ", "ACGTACG", ""),
    ("ACGTACGT", "II'I&III", "ACGT", "    CGT", "ACGT", "CGT"),
    ("ACGTACGT", "!!!!!!!!", "ACGTACGT", "       ", "", ""),
    ("ACGTACGT", "!\"#$%&!\"", "A", "       ", "", ""),
    ("", "", "", "", "", ""),
    ("ACG", "IIIII#II", "ACG", "     ", "ACG", ""),
]


def test_trim_vectors(spark):
    df = spark.createDataFrame([(s, p) for s, p, *_ in VECTORS], "seq string, phred string")
    out = df.select(T.compat_trailing("seq", "phred").alias("tc"), T.compat_leading("seq", "phred").alias("lc"),
                    T.prefix("seq", T.standard_prefix_len("phred")).alias("ts"),
                    T.after_last_bad("seq", "phred").alias("ls")).collect()
    for row, v in zip(out, VECTORS):
        assert (row.tc, row.lc, row.ts, row.ls) == v[2:], v


@pytest.mark.parametrize("bad", ["", "#", "]^-\\\\&", "#+4", "ñ!"])
def test_custom_sets_match_brute_force(spark, bad):
    rows = [("ACGTNACGTA", "I]^-\\\\&I#+"), ("ACGTACGTAC", "+#4IIñII!I"), ("AC", "II"), ("ACGT", "4III")]
    df = spark.createDataFrame(rows, "seq string, phred string")
    got = df.select(T.compat_trailing("seq", "phred", bad).alias("t"), T.compat_leading("seq", "phred", bad).alias("l"),
                    T.standard_prefix_len("phred", bad).alias("k")).collect()
    for (s, p), r in zip(rows, got):
        assert r.t == B.compat_trailing(s, p, bad)
        assert r.l == B.compat_leading(s, p, bad)
        assert r.k == B.std_prefix(p, bad)


def test_null_inputs_stay_null(spark):
    df = spark.createDataFrame([("ACGT", None), (None, "IIII")], "seq string, phred string")
    out = df.select(T.compat_trailing("seq", "phred").alias("t")).collect()
    assert [r.t for r in out] == [None, None]


def _lines(spark, files):
    rows = [(fid, i, line) for fid, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string"), pd.DataFrame(
        rows, columns=["file_id", "line_no", "line"])


FOUR_LINE = {
    1: ["@a", "ACGT", "+", "@III", "@b", "AC", "+b", "+I", "@c", "", "+", "", "@d", "ACG", "+", "II", "", ""],
    2: ["@x\r", "ACGT\r", "+\r", "IIII\r", "@y", "ACGT"],
    3: ["", "", ""],
    4: ["x", "ACGT", "-", "IIII"],
}


def test_four_line_parse_edge_cases(spark):
    df, pdf = _lines(spark, FOUR_LINE)
    dup = df.unionByName(df.where("line_no < 3"))
    got = rows_of(parse_fastq_lines(dup), ["file_id", "read_idx", "name1", "seq", "name2", "phred", "valid", "reason"])
    exp = {(1, 0): (True, None), (1, 1): (True, None), (1, 2): (True, None), (1, 3): (False, "length_mismatch"),
           (2, 0): (True, None), (2, 1): (False, "short_record"), (4, 0): (False, "bad_header")}
    assert {(r[0], r[1]): (r[6], r[7]) for r in got} == exp
    assert [r for r in got if r[0] == 2][0][2:6] == ("@x", "ACGT", "+", "IIII")


WRAPPED = {
    1: ["@r1 long", "ACGTACGT", "ACGT", "+", "@IIIIII", "IIIII", "@r2", "AC", "+", "+I", "junk", "@r3", "ACGT", "+", "II"],
    2: ["noise", "@s1", "", "ACG", "+s1", "I", "", "II", "@s2", "ACGT"],
    3: ["@z", "+", "@q", "A", "+", "I"],
}


def test_parse_is_independent_of_partitioning(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/fastq_lines.parquet")
    a = parse_fastq_lines(lines)
    b = parse_fastq_lines(lines.repartition(37, F.rand(3)))
    assert rows_of(a) == rows_of(b)


def test_max_info_cuts_low_quality_tail():
    from readsmith.operators.readthrough import max_info_length

    good = "I" * 60
    assert max_info_length(good, 33) == 60
    assert max_info_length(good + "#" * 20, 33) == 60
    assert max_info_length("", 33) == 0
    assert max_info_length("!" + good, 33) == 61
