"""Alignment from mate FASTQ files to SAM text, against all combinations of all hits."""

import gzip
import random
import re

import pytest

from readsmith.plans import file_jobs
from tests import brute as B
from tests.helpers import assert_same

M64 = {33: lambda q: q, 64: lambda q: "".join(chr(ord(c) + 31) for c in q)}


def hits_of(seq, genome, m=2):
    seq = seq.upper()
    for strand, s in (("+", seq), ("-", B.revcomp(seq))):
        for contig, bases in genome.items():
            for p in range(len(bases) - len(s) + 1 if len(s) >= 24 else 0):
                n = sum(a != b or b not in "ACGT" for a, b in zip(s, bases[p:p + len(s)]))
                if n <= m:
                    yield contig, p + 1, strand, n


def expected(run, lane, name, seqs, genome):
    found = []
    for c1, p1, s1, n1 in hits_of(seqs[0], genome):
        for c2, p2, s2, n2 in hits_of(seqs[1], genome):
            plus, minus, length = (p1, p2, len(seqs[1])) if s1 == "+" else (p2, p1, len(seqs[0]))
            if c1 == c2 and s1 != s2 and plus <= minus and 1 <= minus + length - plus <= 1000:
                found.append((n1 + n2, c1, p1, p2, s1, (n1, n2), minus + length - plus))
    best = min(found, default=None)
    for i in (0, 1):
        s = seqs[i].upper()
        row = dict(run_id=run, lane=lane, qname=name, mate=i + 1, flag=(77, 141)[i], rname="*", pos=0, cigar="*", tlen=0, seq=s or "*", nm=None)
        if best:
            minus = (best[4] == "-") == (i == 0)
            row |= dict(flag=3 + (64, 128)[i] + (16 if minus else 32), rname=best[1], pos=best[2 + i], cigar=f"{len(s)}M", tlen=-best[6] if minus else best[6],
                        seq=B.revcomp(s) if minus else s, nm=best[5][i])
        yield row


def test_pairs_take_their_best_joint_placement(spark, tmp_path):
    rnd = random.Random(8)
    dna = lambda n: "".join(rnd.choice("ACGT") for _ in range(n))
    repeat = dna(300)
    genome = {"b2": dna(900) + repeat + dna(40) + repeat[:150] + "N" * 5 + dna(1200), "a": dna(200) + repeat + dna(500), "B": "ACG" * 60, "empty": ""}

    def read(contig, at, n, minus, changes=0):
        s = list(genome[contig][at:at + n])
        for i in rnd.sample(range(n), changes):
            s[i] = rnd.choice("ACGTN")
        return B.revcomp("".join(s)) if minus else "".join(s)

    pairs = {}
    for i in range(60):
        contig = rnd.choice(["b2", "b2", "a"])
        at, n1, n2 = rnd.randint(0, len(genome[contig]) - 300), rnd.choice([30, 36, 60]), rnd.choice([30, 50])
        flip = rnd.random() < 0.5
        mates = [read(contig, at, n1, False, rnd.randint(0, 3)), read(contig, at + rnd.choice([0, 20, 200]), n2, True, rnd.randint(0, 2))]
        pairs[f"p{i}"] = mates[::-1] if flip else mates
    pairs |= {"short": ["ACGT", "ACGTACGT"], "none": ["", ""], "far": [read("b2", 0, 40, False), read("b2", 1300, 40, True)], "same": [read("a", 0, 40, False)] * 2,
              "lower": [read("a", 0, 40, False).lower(), read("a", 90, 40, True).lower()], "tandem": ["ACG" * 12, B.revcomp("ACG" * 12)]}

    rows, sheet = [], []
    for run, lane, offset in ((1, 1, 33), (1, 2, 64), (2, 1, None)):  # equal names in several lanes
        names = [p for p in pairs if rnd.random() < 0.7 or p in ("tandem", "none")]
        for mate in (1, 2):
            records = [f"@{p}/{mate}\n{pairs[p][mate - 1]}\n+\n{M64[offset or 33]('#' + 'I' * 99)[:len(pairs[p][mate - 1])]}\n" for p in names]
            records += [f"@{names[0]}/{mate}\nACGT\n+\nIIII\n", f"@alone{mate}\nACGT\n+\nIIII\n", f"@broken\nACGT\n+\nI\n"]
            name = f"r{run}_{lane}_{mate}.fastq" + (".gz" if mate == 2 else "")
            with (gzip.open if mate == 2 else open)(tmp_path / name, "wt") as f:
                f.write("".join(records))
            sheet.append((name, run, lane, mate, offset))
        for p in names:
            rows += expected(run, lane, p, pairs[p], genome)
    (tmp_path / "g.fa").write_text("".join(f">{c} x\n" + "".join(s[i:i + 70].lower() + "\n" for i in range(0, len(s), 70)) for c, s in genome.items()))
    sheet = spark.createDataFrame(sheet, "file string, run_id long, lane int, mate int, qual_offset int")
    out = str(tmp_path / "out")
    got = file_jobs.align_files(spark, str(tmp_path / "*.fastq*"), sheet, str(tmp_path / "g.fa"), out)
    assert_same(got, rows)

    text = "".join(p.read_text() for p in sorted((tmp_path / "out" / "sam").glob("part-*"))).splitlines()
    header = [x for x in text if x.startswith("@")]
    assert header == text[:len(header)] and header[0].startswith("@HD")
    assert {re.search("SN:(\\S+)", x)[1] for x in header if x.startswith("@SQ")} == set(genome)
    for f in (x.split("\t") for x in text[len(header):]):
        assert f[10] == "*" or (set(f[10]) <= {"#", "I"} and len(f[10]) == len(f[9]))
    with pytest.raises(FileExistsError):
        file_jobs.align_files(spark, str(tmp_path / "*.fastq*"), sheet, str(tmp_path / "g.fa"), out)
