"""Small cases worked out by hand: redelivered files, restarted streams, broken and repeated records."""

import os
import random
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from readsmith.operators.align import align
from readsmith.operators.pairs import drop_filtered
from readsmith.plans import jobs
from readsmith.sources.fastq_text import read_fastq_compat
from readsmith.streaming.lateness_stream import current_lateness, start_lateness_stream
from readsmith.streaming.qc_stream import run_totals, start_qc_stream

FILES = "file_id long, run_id long, lane int, mate int, path string, codec string, arrived_at timestamp"
RUNS = "run_id long, run_name string, sample_name string, instrument string, platform string, layout string, read_length int, qual_offset int, lanes int, adapter_id long, started_at timestamp"


def fastq_lines(spark, files):
    rows = [(file_id, i, line) for file_id, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def tables(spark, deliveries):
    files = [(i, run, 1, None, path, "none", datetime(2026, 2, 1 + i)) for i, run, path in deliveries]
    runs = [(r, f"XRR{r}", "s", None, "SHORT_READ", "SINGLE", 4, 33, 1, None, datetime(2026, 1, 1)) for r in (1, 2)]
    return spark.createDataFrame(files, FILES), spark.createDataFrame(runs, RUNS)


@pytest.mark.parametrize("texts", [
    {0: "@a\nACGT\n+\nIIII", 1: "@b\nAC\n+\nII", 2: "@broken\nACGT\n+"},  # path p again, without a valid record
    {0: "@a\nACGT\n+", 1: "@b\nAC", 2: "@c"},  # no valid record at all
    {0: "@a\nACGT\n+\nIIII", 1: "@b\nAC\n+\nII", 2: "@c\nACG\n+\nIII"}])
@pytest.mark.parametrize("second_run", [1, 2])
def test_merging_batches_equals_loading_all(spark, tmp_path, texts, second_run):
    files, runs = tables(spark, [(0, 1, "p"), (1, 2, "q"), (2, second_run, "p")])
    lines = fastq_lines(spark, texts)
    merged = jobs.reads_ingest_incremental(spark, lines, files, runs, str(tmp_path / "merged"), n_batches=3)
    loaded = jobs.reads_ingest_job(spark, lines, files, runs, str(tmp_path / "loaded"))
    rows = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    assert rows(merged) == rows(loaded)


def without_last_commit(checkpoint, copy):
    """The checkpoint as it is when a job dies after writing a batch, but before noting it as done."""
    last = max(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    shutil.copytree(checkpoint, copy, ignore=lambda d, names: [n for n in names if os.path.basename(d) == "commits" and str(last) in n])


def test_streams_resume_between_output_and_commit(spark, tmp_path):
    files, runs = tables(spark, [(0, 1, "p"), (1, 2, "q")])
    at = lambda name: str(tmp_path / name)
    files.write.parquet(at("files"))
    fastq_lines(spark, {0: "@a\nACGT\n+\nIIII", 1: "@b\nAC\n+\nII"}).write.parquet(at("lines"))
    deliveries = spark.readStream.schema(FILES).parquet(at("files"))
    lines = spark.readStream.schema("file_id long, line_no long, line string").parquet(at("lines"))
    starts = {"late": lambda c: start_lateness_stream(spark, deliveries, runs, at("late"), c, available_now=True),
              "qc": lambda c: start_qc_stream(spark, lines, files, at("qc"), c, available_now=True)}
    reads = {"late": current_lateness, "qc": run_totals}
    for name, start in starts.items():
        start(at(f"{name}-checkpoint")).awaitTermination()
        before = sorted(map(str, reads[name](spark, at(name)).collect()))
        without_last_commit(at(f"{name}-checkpoint"), at(f"{name}-copy"))
        start(at(f"{name}-copy")).awaitTermination()
        assert sorted(map(str, reads[name](spark, at(name)).collect())) == before and len(before) == 2


def test_a_broken_record_stops_even_a_count(spark, tmp_path):
    (tmp_path / "x.fastq").write_text("@a\nAC\n+\nII\n@b\nAC\n+\n@c\nAC\n+\nII\n")
    with pytest.raises(Exception, match="without a quality line"):
        read_fastq_compat(spark, str(tmp_path / "x.fastq")).count()


def test_a_flagged_later_copy_leaves_its_pair(spark):
    files = spark.createDataFrame([(m, 1, 1, m, f"p{m}", "none", datetime(2026, 2, 1)) for m in (1, 2)], FILES)
    name = lambda mate, flag: f"@inst:1:FC:1:1:5:5 {mate}:{flag}:0:ACGT"
    rows = [(1, 0, name(1, "N")), (1, 1, name(1, "Y")), (2, 0, name(2, "N"))]
    records = spark.createDataFrame(rows, "file_id long, read_idx long, name1 string") \
        .withColumns({"seq": F.lit("A"), "name2": F.lit("+"), "phred": F.lit("I")})
    assert sorted((r.file_id, r.read_idx) for r in drop_filtered(records, files).collect()) == [(1, 0), (2, 0)]


def test_long_reads_align_piece_by_piece(spark):
    import random

    rnd = random.Random(2)
    genome = "".join(rnd.choice("ACGT") for _ in range(6000))
    fasta = spark.createDataFrame([(0, ">chr1")] + [(i + 1, genome[i * 60:i * 60 + 60]) for i in range(100)], "line_no long, line string")
    swap = lambda s, i: s[:i] + ("A" if s[i] != "A" else "C") + s[i + 1:]
    reads = [(0, genome[100:5100]), (1, swap(swap(genome[:1025], 3), 1024)), (2, swap(swap(swap(genome[50:900], 1), 400), 800)), (3, genome[5900:])]
    got = align(spark.createDataFrame(reads, "id long, seq string"), fasta).collect()
    assert sorted((r.id, r.pos, r.strand, r.mismatches, r.length) for r in got) == [(0, 101, "+", 0, 5000), (1, 1, "+", 2, 1025), (3, 5901, "+", 0, 100)]


def test_empty_lines_at_a_files_end_are_no_record(spark):
    from readsmith.streaming.qc_stream import file_totals

    lines = fastq_lines(spark, {0: "@a\nAC#T\n+\nII#I\n\n\n\n\n", 1: "@b\nAC\n+"}).withColumn("run_id", F.lit(7).cast("long"))
    assert sorted(map(tuple, file_totals(lines).collect())) == [(0, 7, 1, 4, 2, 0), (1, 7, 0, 0, 0, 1)]


def test_reads_with_equal_keys_keep_their_hits(spark):
    rnd = random.Random(12)
    genome = "".join(rnd.choice("ACGT") for _ in range(2000))
    fasta = spark.createDataFrame([(0, ">c"), (1, genome)], "line_no long, line string")
    changed = "T" if genome[150] != "T" else "A"
    reads = [("x", genome[100:200]), ("x", genome[700:800]), ("x", genome[700:800]), ("x", genome[100:150] + changed + genome[151:200]),
             ("long", genome[900:1500]), ("long", genome[900:1500])]
    got = align(spark.createDataFrame(reads, "id string, seq string"), fasta).collect()
    assert sorted((r.id, r.pos, r.mismatches) for r in got) == [("long", 901, 0), ("x", 101, 0), ("x", 101, 1), ("x", 701, 0)]
