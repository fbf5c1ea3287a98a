"""Plan shape of the trims, and properties of the trims and of the FASTQ round trip."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from readsmith.functions import trims as T
from readsmith.operators.trim import compat_trim_reads, standard_leading, standard_trailing
from readsmith.sources.fastq_text import read_fastq, write_fastq
from tests import brute as B

QUAL = st.text(alphabet="!\"#$%&'()*+@I;<=>?ABCDEFGHIJ", max_size=40)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trims_do_not_shuffle_or_call_python(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    snap = tempfile.mkdtemp(prefix="readsmith-snap-")
    from readsmith.plans.inputs import Inputs
    Inputs(spark, folder).records.write.mode("overwrite").parquet(snap)
    reads = spark.read.parquet(snap)
    for df in (standard_trailing(reads), standard_leading(reads), compat_trim_reads(reads)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan
        assert "ReadSchema" in plan


def test_parse_shuffles_lines_once(spark):
    from readsmith.sources.fastq_lines import parse_fastq_lines

    lines = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "fastq_lines.parquet"))
    text = _plan(parse_fastq_lines(lines))
    # One shuffle of the records and one of the small, map-side-combined per-file maximum.
    assert text.count("Exchange hashpartitioning(file_id") == 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), QUAL), min_size=1, max_size=30))
def test_trim_properties(spark, pairs):
    rows = [("ACGT" * 10)[:len(p)] for _, p in pairs]
    data = [(s, p) for s, (_, p) in zip(rows, pairs)]
    df = spark.createDataFrame(data, "seq string, phred string")
    out = df.select("seq", "phred",
                    T.prefix("seq", T.standard_prefix_len("phred")).alias("ts"),
                    T.prefix("phred", T.standard_prefix_len("phred")).alias("tp"),
                    T.after_last_bad("seq", "phred").alias("ls"), T.after_last_bad("phred", "phred").alias("lp"),
                    T.compat_trailing("seq", "phred").alias("tc")).collect()
    for r in out:
        assert len(r.ts) == len(r.tp) and len(r.ls) == len(r.lp)
        assert not any(c in B.BAD for c in r.tp + r.lp)
        assert r.seq.startswith(r.ts) and r.seq.endswith(r.ls) and r.seq.startswith(r.tc)
        assert B.std_prefix(r.tp) == len(r.tp) and B.std_suffix(r.lp) == len(r.lp)
        assert r.tc == B.compat_trailing(r.seq, r.phred)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ACGTN", max_size=30), QUAL), min_size=1, max_size=40))
def test_write_then_scan_is_identity(spark, pairs):
    recs = [(f"@r{i} x", s, "+", (p * 40)[:len(s)] if p else "I" * len(s)) for i, (s, p) in enumerate(pairs)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(recs)], "k long, name1 string, seq string, name2 string, phred string")
    out = os.path.join(tempfile.mkdtemp(prefix="readsmith-rt-"), "fq")
    write_fastq(df, out, order_by=["k"])
    back = read_fastq(spark, out).collect()
    last = {}
    for r in back:
        last[r.file] = max(last.get(r.file, -1), r.read_idx)
    rebuilt = []
    for r in back:
        if r.valid:
            rebuilt.append((r.name1, r.seq, r.name2, r.phred))
        else:
            # Only an empty read that ends a file differs: its empty quality line is a trailing empty line.
            assert (r.reason, r.seq, r.phred, r.read_idx) == ("short_record", "", None, last[r.file])
            rebuilt.append((r.name1, r.seq, r.name2, ""))
    assert sorted(rebuilt) == sorted(recs)


LINE = st.sampled_from(["@r1", "@r2 x", "+", "+r1", "ACGT", "AC", "acgN", "IIII", "II", "@I", "+I", "", "I#!",
                        "ACGT\r", "+\r", "@r3\r", "\r"])


def _brute_four_line(rows):
    import pandas as pd

    files = {}
    for fid, no, line in rows:
        files.setdefault(fid, {})[no] = line[:-1] if line.endswith("\r") else line
    out = []
    for fid, ls in files.items():
        nonempty = [n for n, x in ls.items() if x != ""]
        if not nonempty:
            continue
        last = max(nonempty)
        for r in range(last // 4 + 1):
            f = [ls.get(4 * r + i) if 4 * r + i <= last else None for i in range(4)]
            if any(x is None for x in f):
                reason = "short_record"
            elif not f[0].startswith("@"):
                reason = "bad_header"
            elif not f[2].startswith("+"):
                reason = "bad_separator"
            elif len(f[1]) != len(f[3]):
                reason = "length_mismatch"
            else:
                reason = None
            out.append((fid, r, *f, reason is None, reason))
    return sorted(out, key=repr), pd.DataFrame(rows, columns=["file_id", "line_no", "line"])


def test_most_frequent_kmers_with_shared_cells(spark):
    import random
    from collections import Counter

    from readsmith.operators.kmers import top_kmers

    rng = random.Random(5)
    reads = ["".join(rng.choice("ACGT") for _ in range(rng.randrange(0, 60))) for _ in range(40)] + ["ACGTTGCA" * 4] * 7 + [None, "NNNN"]
    pair = str.maketrans("ACGT", "TGCA")
    words = (s[i:i + 5] for s in reads if s for i in range(len(s) - 4) if "N" not in s[i:i + 5])
    counts = Counter(min(w, w.translate(pair)[::-1]) for w in words)
    expected = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
    df = spark.createDataFrame([(s,) for s in reads], "seq string")
    for top, cells in ((3, 16), (3, 1 << 20), (10_000, 64)):
        assert [(r.kmer, r.est_count) for r in top_kmers(df, 5, top, cells).collect()] == expected[:top]


def test_reads_join_their_files_and_runs_without_a_shuffle(spark, sf01):
    from readsmith.operators.reads import reads_table
    from readsmith.plans.inputs import Inputs

    t = Inputs(spark, sf01)
    records = spark.range(1000).selectExpr("id file_id", "id read_idx", "'@a' name1", "'A' seq", "'+' name2", "'I' phred")
    plan = reads_table(records, t.files, t.runs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_records_are_not_shuffled_by_file(spark, sf01, tmp_path):
    """Tables of a row per file are broadcast however large Spark takes them for, as one file may hold most records."""
    from readsmith.plans import queries as q
    from readsmith.sources.fastq_text import read_fastq

    (tmp_path / "a.fastq").write_text("@a\nACGT\n+\nIIII\n")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")
    try:
        for df in (q.fastq_parse(spark, sf01), read_fastq(spark, str(tmp_path))):
            assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
        plan = q.max_info_trim(spark, sf01)._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    finally:
        spark.conf.unset(limit)


def test_lines_do_not_meet_by_file_to_find_unknown_encodings(spark, sf01):
    from readsmith.operators.quality import file_offsets
    from readsmith.plans.inputs import Inputs

    t, limit = Inputs(spark, sf01), "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")
    try:
        plan = _plan(file_offsets(t.records, t.files, t.runs, t.lines))
    finally:
        spark.conf.unset(limit)
    assert not [x for x in plan.splitlines() if "SortMergeJoin" in x and "LeftAnti" in x]


def test_reads_of_a_batch_do_not_meet_by_file(spark, sf01):
    """The delivery table of a batch comes from a checkpoint, whose size Spark does not know."""
    from readsmith.operators.reads import reads_table
    from readsmith.plans.inputs import Inputs

    t, limit = Inputs(spark, sf01), "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")
    try:
        assert "SortMergeJoin" not in _plan(reads_table(t.records, t.files, t.runs))
    finally:
        spark.conf.unset(limit)


def test_fastq_files_are_read_once_after_their_lines_are_counted(spark, tmp_path):
    (tmp_path / "a.fastq").write_text("@a\nACGT\n+\nIIII\n\n\n")
    found = read_fastq(spark, str(tmp_path))
    assert _plan(found).count("FileScan text") == 1
    assert [tuple(r) for r in found.collect()] == [("a.fastq", 0, "@a", "ACGT", "+", "IIII", True, None)]


def test_lines_of_a_file_are_shuffled_once_before_they_are_sorted(spark, tmp_path):
    (tmp_path / "a.fastq").write_text("@a\nAC\n+\nII\n")
    to_scan = _plan(read_fastq(spark, str(tmp_path))).partition("FileScan text")[0]
    assert to_scan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in to_scan.partition("Exchange hashpartitioning")[2]


def test_trimmer_chain_looks_for_adapters_once(spark, sf01):
    from readsmith.plans.inputs import Inputs
    from readsmith.plans.jobs import trimmer_chain

    t = Inputs(spark, sf01)
    assert _plan(trimmer_chain(t.records, t.files, t.runs, t.adapters, lines=t.lines)).count("ArrowEvalPython [adapter_start") == 1


@given(st.lists(st.tuples(QUAL, st.sampled_from([33, 64])), max_size=8), st.integers(1, 6), st.integers(-3, 30))
@settings(max_examples=200, deadline=None)
def test_window_cuts(reads, window, threshold):
    import pandas as pd

    from readsmith.operators.quality import window_cuts

    def kept(text, offset):
        q = [ord(c) - offset for c in text]
        if len(q) < window:
            return len(q) if sum(q) >= threshold * len(q) else 0
        return next((i for i in range(len(q) - window + 1) if sum(q[i:i + window]) < window * threshold), len(q))

    texts, offsets = pd.Series([r[0] for r in reads], dtype=object), pd.Series([r[1] for r in reads], dtype="int32")
    assert window_cuts(texts, offsets, window, threshold).tolist() == [kept(*r) for r in reads]
