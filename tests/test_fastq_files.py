"""FASTQ text files: the two scans and the trimming jobs on small made-up files."""

import gzip
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from readsmith.plans import jobs
from readsmith.sources.fastq_text import read_fastq, read_fastq_compat
from tests.helpers import rows_of


def write(folder, name, text, gz=False):
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wt", newline="") as fh:
            fh.write(text)
    else:
        with open(path, "w", newline="") as fh:
            fh.write(text)
    return path


@pytest.fixture
def tmp():
    return tempfile.mkdtemp(prefix="readsmith-fq-")


def test_compat_scan_drops_later_at_signs(spark, tmp):
    p = write(tmp, "a.fq", "@r1\nACGT\n+\nIIII\n@r2\nACGA\n+\nII#I\n")
    rows = read_fastq_compat(spark, p).collect()
    assert [r.name1 for r in rows] == ["@r1", "r2"]
    out = os.path.join(tmp, "out")
    got = sorted(r.value for r in jobs.trim_fastq_job(spark, p, out).collect())
    assert got == sorted(["@r1\nACGT\n+\nIIII", "r2\nAC\n+\nII#I"])
    assert sorted(spark.read.text(out).collect()) == sorted(spark.createDataFrame(
        [("@r1",), ("ACGT",), ("+",), ("IIII",), ("r2",), ("AC",), ("+",), ("II#I",)], "value string").collect())
    with pytest.raises(FileExistsError):
        jobs.trim_fastq_job(spark, p, out)


def test_compat_scan_fails_on_at_quality(spark, tmp):
    p = write(tmp, "b.fq", "@r1\nACGT\n+\n@III\n@r2\nAC\n+\nII\n")
    with pytest.raises(PySparkException):
        read_fastq_compat(spark, p).collect()


def test_standard_scan_cases(spark, tmp):
    write(tmp, "c.fq", "@r1\r\nACGT\r\n+\r\n@III\r\n@r2\r\nAC\r\n+r2\r\n+I")
    write(tmp, "d.fq.gz", "@z1\nAAAA\n+\nII!I\n@z2\n\n+\n\n", gz=True)
    write(tmp, "e.fq", "@t1\nACGT\n+\nIIII\n@t2\nAC\n")
    parsed = rows_of(read_fastq(spark, tmp), ["file", "read_idx", "name1", "seq", "name2", "phred", "valid", "reason"])
    assert ("c.fq", 0, "@r1", "ACGT", "+", "@III", True, None) in parsed
    assert ("c.fq", 1, "@r2", "AC", "+r2", "+I", True, None) in parsed
    # The final empty quality line is a trailing empty line, so only phred is missing.
    assert ("d.fq.gz", 1, "@z2", "", "+", None, False, "short_record") in parsed
    assert ("e.fq", 1, "@t2", "AC", None, None, False, "short_record") in parsed
    out, quarantine = os.path.join(tmp, "..", os.path.basename(tmp) + "-out"), tmp + "-q"
    trimmed = rows_of(jobs.trim_fastq_job_standard(spark, tmp, out, quarantine))
    assert ("d.fq.gz", 0, "@z1", "AA", "+", "II") in trimmed
    assert len(trimmed) == 4
    back = rows_of(read_fastq(spark, out).where("valid").select("name1", "seq", "name2", "phred"))
    assert sorted(back) == sorted(r[2:] for r in trimmed)
    q = rows_of(spark.read.parquet(quarantine))
    assert sorted(q) == sorted([("d.fq.gz", 1, "short_record"), ("e.fq", 1, "short_record")])


def test_standard_scan_is_split_invariant(spark, tmp):
    recs = "".join(f"@q{i}\n{'ACGT' * (i % 7 + 1)}\n+\n{'@+I#' * (i % 7 + 1)}\n" for i in range(3000))
    p = write(tmp, "big.fq", recs)
    whole = rows_of(read_fastq(spark, p))
    conf = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(conf)
    try:
        spark.conf.set(conf, "4096")
        assert read_fastq(spark, p).rdd.getNumPartitions() >= 1
        split = rows_of(read_fastq(spark, p))
    finally:
        spark.conf.set(conf, old)
    assert split == whole
    assert len(whole) == 3000 and all(r[6] for r in whole)


def test_compat_scan_is_split_invariant(spark, tmp):
    recs = "".join(f"@q{i}\nACGTACGT\n+\nII#IIIII\n" for i in range(3000))
    p = write(tmp, "c.fq", recs)
    whole = rows_of(read_fastq_compat(spark, p))
    conf = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(conf)
    try:
        spark.conf.set(conf, "4096")
        split = rows_of(read_fastq_compat(spark, p))
    finally:
        spark.conf.set(conf, old)
    assert split == whole and len(whole) == 3000


def test_filtering_by_file_keeps_records(spark, tmp):
    write(tmp, "x.fq", "@a\nAC\n+\nII\n@b\nAG\n+\nI#\n")
    write(tmp, "y.fq", "@c\nTT\n+\n##\n")
    df = read_fastq(spark, tmp)
    assert rows_of(df.where(F.col("file") == "x.fq").select("name1")) == [("@a",), ("@b",)]
