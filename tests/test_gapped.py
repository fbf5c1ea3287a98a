"""Gapped alignment against full dynamic programming over every contig."""

import random
import re

import numpy as np
import pytest

from readsmith.operators import gapped
from readsmith.plans import file_jobs
from tests import brute as B


def fewest_edits(read, contig):
    """(edits, gap bases, 1-based start) of the best place in a contig, cell by cell."""
    rows = [[(0, 0, j) for j in range(len(contig) + 1)]]
    add = lambda cell, edits, gaps: (cell[0] + edits, cell[1] + gaps, cell[2])
    for i, base in enumerate(read, 1):
        row = [add(rows[-1][0], 1, 1)]
        for j, other in enumerate(contig, 1):
            row.append(min(add(rows[-1][j - 1], int(base != other or base not in "ACGT"), 0), add(rows[-1][j], 1, 1), add(row[-1], 1, 1)))
        rows.append(row)
    edits, gaps, start = min(rows[-1])
    return edits, gaps, start + 1


def best(read, genome):
    places = []
    for strand, s in (("+", read.upper()), ("-", B.revcomp(read.upper()))):
        for contig, bases in genome.items():
            if bases and s:
                edits, gaps, pos = fewest_edits(s, bases)
                places.append((edits, gaps, contig, pos, strand))
    found = min(places, default=(1,))
    return found if found[0] * 20 <= len(read) and places else None


def check_cigar(read, genome, r):
    s, at, place, edits, gaps = (read.upper() if r.strand == "+" else B.revcomp(read.upper())), 0, r.pos - 1, 0, 0
    for n, op in re.findall(r"(\d+)([MID])", r.cigar):
        n = int(n)
        if op == "M":
            pairs = list(zip(s[at:at + n], genome[r.contig][place:place + n], strict=True))
            edits += sum(a != b or a not in "ACGT" for a, b in pairs)
        else:
            edits, gaps = edits + n, gaps + n
        at, place = at + n * (op != "D"), place + n * (op != "I")
    assert at == len(s) and place <= len(genome[r.contig]) and (edits, gaps) == (r.edits, r.gap_bases)


@pytest.fixture(scope="module")
def case():
    rnd = random.Random(6)
    dna = lambda n: "".join(rnd.choice("ACGT") for _ in range(n))
    repeat = dna(90)
    genome = {"b": dna(150) + repeat + "ACAC" * 12 + dna(60), "a": dna(80) + repeat + "NNN" + dna(100) + "R" + dna(20), "B": "A" * 50, "e": ""}
    reads = ["", "A", "ac", "GATTACA", "N" * 30, "A" * 45, "T" * 51, "ACAC" * 10, repeat, repeat[:19], genome["a"][-60:] + "G", "TT" + genome["b"][:58]]
    while len(reads) < 130:
        contig = genome[rnd.choice("ab")]
        n = rnd.choice([12, 19, 20, 25, 41, 60, 80, 100])
        at = rnd.randint(0, len(contig) - n)
        s = list(contig[at:at + n])
        for _ in range(rnd.randint(0, n // 20 + 1)):
            i = rnd.randrange(len(s))
            s[i] = rnd.choice(["", s[i] + rnd.choice("ACGT"), rnd.choice("ACGTN"), s[i].lower()])
        s = "".join(s)
        reads.append(B.revcomp(s.upper()) if rnd.random() < 0.5 else s)
    return genome, reads


def fasta_of(genome):
    lines = []
    for contig, bases in genome.items():
        lines += [f">{contig} made up", *(bases[i:i + 60].lower() for i in range(0, len(bases), 60))]
    return list(enumerate(lines))


def test_places_equal_full_dynamic_programming(spark, case, monkeypatch):
    genome, reads = case
    frame = spark.createDataFrame(list(enumerate(reads)), "id long, seq string")
    fasta = spark.createDataFrame(fasta_of(genome), "line_no long, line string")
    got = {r.id: r for r in gapped.best_gapped(frame, fasta).collect()}
    for i, read in enumerate(reads):
        found = best(read, genome)
        r = got.get(i)
        assert (r and (r.edits, r.gap_bases, r.contig, r.pos, r.strand)) == found, read
        if r:
            check_cigar(read, genome, r)
    assert sum(r.gap_bases > 0 for r in got.values()) > 5
    assert gapped.best_gapped(frame.limit(0), fasta).count() == 0


def test_reads_move_from_sam_to_another_genome(spark, case, tmp_path):
    genome, reads = case
    reads = [r for r in reads if r]
    sam = ["@HD\tVN:1.6"] + [f"r{i}\t{(0, 16, 65, 145)[i % 4]}\told\t5\t60\t*\t*\t0\t0\t{s}\t{'I' * len(s)}" for i, s in enumerate(reads)]
    lines = spark.createDataFrame([(7, i, x) for i, x in enumerate(sam)], "sam_id long, line_no long, line string")
    got = {r.line_no: r for r in file_jobs.realign_reads(lines, spark.createDataFrame(fasta_of(genome), "line_no long, line string"), str(tmp_path / "out")).collect()}
    assert sorted(got) == list(range(1, len(sam)))
    text = "".join(p.read_text() for p in sorted((tmp_path / "out" / "sam").glob("part-*"))).splitlines()
    assert [x.split("\t")[0] for x in text[:5]] == ["@HD"] + ["@SQ"] * 4 and len(text) == 5 + len(reads)
    for i, (s, x) in enumerate(zip(reads, text[5:]), 1):
        f, r = x.split("\t"), got[i]
        original = B.revcomp(s) if int(sam[i].split("\t")[1]) & 16 else s
        assert f[0] == f"r{i - 1}" and (f[2], int(f[3]), f[5]) == ((r.contig, r.pos, r.cigar) if r.contig else ("*", 0, "*"))
        assert f[9].upper() == (B.revcomp(original.upper()) if r.strand == "-" else original.upper())


def test_band_costs_of_identical_texts():
    codes = np.array([[3, 4, 5, 6, 3, 4]], np.uint8)
    windows = np.array([[0, 3, 4, 5, 6, 3, 4, 0]], np.uint8)
    assert gapped.band_costs(codes, windows)[0].min() == 1  # no edit, from the second column on
