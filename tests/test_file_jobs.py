"""Jobs from files to files, against plain sequential versions on table data and small made-up files."""

import gzip
import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from readsmith.plans import file_jobs
from tests.helpers import assert_same, rows_of

SWAP = str.maketrans("ACGT", "TGCA")


def table(folder, name):
    return duckdb.sql(f"select * from read_parquet('{os.path.join(folder, name)}.parquet')").fetchall()


def genome_of(lines):
    out, name = {}, None
    for _, line in sorted(lines):
        line = line.rstrip("\r")
        if line.startswith(">"):
            name = line[1:].split(" ")[0]
            out[name] = ""
        elif name:
            out[name] += line.strip().upper()
    return out


def observations(sam, genome):
    """Each read base on a reference position: record key, read group, contig, position, base, reference base, quality character."""
    for sam_id, line_no, line in sam:
        f = line.split("\t")
        if line.startswith("@") or len(f) < 11 or not all(re.fullmatch(r"[+-]?\d+", f[i]) for i in (1, 3, 4, 7, 8)):
            continue
        flag, pos, cigar, seq, qual = int(f[1]), int(f[3]), re.findall(r"(\d+)([MIDNSHP=X])", f[5]), f[9].upper(), f[10]
        if flag & (4 | 256 | 1024 | 2048) or f[2] == "*" or int(f[4]) < 20:
            continue
        if sum(int(n) for n, op in cigar if op in "MIS=X") != len(seq) or (qual != "*" and len(qual) != len(seq)):
            continue
        rg = next((t.split(":", 2)[2] for t in f[11:] if t.startswith("RG:")), None)
        at, where = 0, pos
        for n, op in cigar:
            for i in range(int(n)):
                if op in "M=X" and 0 < where + i <= len(genome.get(f[2], "")):
                    yield rg, f[2], where + i, seq[at + i], genome[f[2]][where + i - 1], None if qual == "*" else qual[at + i]
            at += int(n) if op in "MIS=X" else 0
            where += int(n) if op in "MDN=X" else 0


def expected_variants(sam, genome):
    seen = {}
    for _, contig, pos, base, ref, qual in observations(sam, genome):
        if base in "ACGT" and ref in "ACGT" and (qual is None or qual not in '!"#$%&'):
            seen.setdefault((contig, pos, ref), Counter())[base] += 1
    return [dict(contig=c, pos=p, ref=r, alt=b, alt_count=n, depth=sum(x.values()), share=n / sum(x.values()), called=n >= 2 and n / sum(x.values()) >= 0.2)
            for (c, p, r), x in seen.items() for b, n in x.items() if b != r]


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_variants_and_recalibration(spark, tmp_path, source):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], source)
    sam, fasta = [r for r in table(folder, "sam_lines") if None not in r], sorted(r for r in table(folder, "ref_fasta") if None not in r)
    (tmp_path / "sam").mkdir()
    for sam_id in {r[0] for r in sam}:
        text = "".join(line + "\n" for s, _, line in sorted(sam) if s == sam_id).encode()
        (tmp_path / "sam" / f"{sam_id}.sam{'.gz' if sam_id % 2 else ''}").write_bytes(gzip.compress(text) if sam_id % 2 else text)
    (tmp_path / "genome.fasta").write_text("".join(line + "\n" for _, line in fasta), newline="")
    genome = genome_of(fasta)
    found = file_jobs.find_variants(spark, str(tmp_path / "sam"), str(tmp_path / "genome.fasta"), str(tmp_path / "out"))
    wanted = expected_variants(sam, genome)
    assert_same(found, wanted)
    vcf = [r.value for r in spark.read.text(str(tmp_path / "out" / "vcf")).collect()]
    body = [line.split("\t") for line in vcf if not line.startswith("#")]
    assert sorted((f[0], int(f[1]), f[4]) for f in body) == sorted((w["contig"], w["pos"], w["alt"]) for w in wanted if w["called"])

    called, groups = {(w["contig"], w["pos"]) for w in wanted if w["called"]}, {}
    for rg, contig, pos, base, ref, qual in observations(sam, genome):
        if qual is not None and base in "ACGT" and ref in "ACGT" and (contig, pos) not in called:
            x = groups.setdefault((rg, ord(qual) - 33), [0, 0])
            x[0], x[1] = x[0] + 1, x[1] + (base != ref)
    new = {k: min(93, math.floor(-10 * math.log10((e + 1) / (n + 10 ** (k[1] / 10))) + 0.5)) for k, (n, e) in groups.items()}
    frames = [spark.createDataFrame(sam, "sam_id long, line_no long, line string"), spark.createDataFrame(fasta, "line_no long, line string")]
    got = file_jobs.recalibrate_qualities(*frames, str(tmp_path / "recalibrated"))
    records = []
    for sam_id, line_no, line in sam:
        f = line.split("\t")
        if not line.startswith("@") and len(f) >= 11 and all(re.fullmatch(r"[+-]?\d+", f[i]) for i in (1, 3, 4, 7, 8)) and f[10] != "*":
            rg = next((t.split(":", 2)[2] for t in f[11:] if t.startswith("RG:")), None)
            records.append(dict(sam_id=sam_id, line_no=line_no, qual="".join(chr(new.get((rg, ord(c) - 33), ord(c) - 33) + 33) for c in f[10])))
    assert_same(got, records)


def merged(a, qa, b, qb):
    a, r, q = a.upper(), b.upper().translate(SWAP)[::-1], qb[::-1]
    best = None
    for n in range(10, min(len(a), len(r)) + 1):
        wrong = sum(x != y or x not in "ACGT" for x, y in zip(a[len(a) - n:], r))
        if wrong * 10 <= n and (best is None or wrong * best[0] <= best[1] * n):
            best = n, wrong
    if best is None:
        return None, None, None
    n, start = best[0], len(a) - best[0]
    both = [(y, k) if k > j else (x, j) for x, j, y, k in zip(a[start:], qa[start:], r, q)]
    return n, a[:start] + "".join(x for x, _ in both) + r[n:], qa[:start] + "".join(x for _, x in both) + q[n:]


def test_mate_files_interleave(spark, tmp_path):
    (tmp_path / "a_1.fastq").write_text("@x/1\nAC\n+\nII\n@y/1\nAG\n+\nII\n@x/1\nTT\n+\nII\n")
    with gzip.open(tmp_path / "a_2.fastq.gz", "wt") as fh:
        fh.write("@x/2\nGG\n+\nII\n@z/2\nCC\n+\nII\n")
    got = file_jobs.interleave_files(spark, str(tmp_path / "a_1.fastq"), str(tmp_path / "a_2.fastq.gz"), str(tmp_path / "out"))
    assert rows_of(got) == [("@x/1\nAC\n+\nII\n@x/2\nGG\n+\nII",)]
    assert spark.read.text(str(tmp_path / "out")).select(F.count("*")).first()[0] == 8
