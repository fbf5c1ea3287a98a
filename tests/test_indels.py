"""Insertions and deletions against a version that tries every place of a gap on the whole contig."""

import os
import random
import re
from collections import defaultdict

import pytest

from readsmith.operators import indels as I
from readsmith.plans import file_jobs
from tests.helpers import assert_same
from tests.test_file_jobs import genome_of, table


def expected(sam, genome):
    shown, spans = defaultdict(set), {}
    for key, line in enumerate(line for _, _, line in sam):
        f = line.split("\t")
        if line.startswith("@") or len(f) < 11 or not all(re.fullmatch(r"[+-]?\d+", f[i]) for i in (1, 3, 4, 7, 8)):
            continue
        cigar, seq, contig = [(int(n), op) for n, op in re.findall(r"(\d+)([MIDNSHP=X])", f[5])], f[9].upper(), f[2]
        if int(f[1]) & (4 | 256 | 1024 | 2048) or contig == "*" or int(f[4]) < 20:
            continue
        if sum(n for n, op in cigar if op in "MIS=X") != len(seq) or (f[10] != "*" and len(f[10]) != len(seq)):
            continue
        at, place, bases = 0, int(f[3]) - 1, genome.get(contig)
        spans[key] = contig, place + 1, place + sum(n for n, op in cigar if op in "MDN=X")
        for n, op in cigar:
            text = seq[at:at + n] if op == "I" else (bases or "")[place:place + n]
            if op in "ID" and n and bases is not None and place <= len(bases) and len(text) == n and set(text) <= set("ACGT"):
                if op == "I":
                    new = bases[:place] + text + bases[place:]
                    left = next(p for p in range(place + 1) if bases[:p] + new[p:p + n] + bases[p:] == new)
                    long = new[max(0, left - 1):left + n + (left == 0)]
                    short = bases[max(0, left - 1):max(1, left)]
                    variant = max(1, left), short, long
                else:
                    new = bases[:place] + bases[place + n:]
                    left = next(p for p in range(place + 1) if bases[:p] + bases[p + n:] == new)
                    variant = max(1, left), bases[max(0, left - 1):left + n + (left == 0)], new[max(0, left - 1):max(1, left)]
                shown[contig, *variant].add(key)
            at += n if op in "MIS=X" else 0
            place += n if op in "MDN=X" else 0
    out = []
    for (contig, pos, ref, alt), keys in shown.items():
        depth = len(keys | {k for k, (c, first, last) in spans.items() if c == contig and first <= pos < last})
        share = len(keys) / depth
        out.append(dict(contig=contig, pos=pos, ref=ref, alt=alt, alt_count=len(keys), depth=depth, share=share, called=len(keys) >= 2 and share >= 0.2))
    return out


def run(spark, tmp_path, sam, fasta):
    for name, lines in (("reads.sam", [line for _, _, line in sam]), ("genome.fasta", [line for _, line in fasta])):
        (tmp_path / name).write_text("".join(line + "\n" for line in lines), newline="")
    return file_jobs.find_indels(spark, str(tmp_path / "reads.sam"), str(tmp_path / "genome.fasta"), str(tmp_path / "out"))


def test_gaps_in_repeats(spark, tmp_path, monkeypatch):
    """Made-up records with gaps at random places of contigs full of repeats, in tiles shorter than the repeats."""
    monkeypatch.setattr(I, "TILE", 7)
    monkeypatch.setattr(I, "GROWTH", 2)
    rnd = random.Random(2)
    contigs = {"a": "A" * 40 + "CAG" * 12 + "ACGT" + "T" * 9, "b": "GATTACA" * 8 + "N" + "AC" * 20, "c": "".join(rnd.choice("ACGTacgtN") for _ in range(80)), "d": "AAAA"}
    fasta = [(i, x) for i, x in enumerate(x for name, bases in contigs.items() for x in (f">{name}", bases[:33], bases[33:]))]
    sam = []
    for i in range(500):
        name = rnd.choice("aaabbccde")
        n, pos = len(contigs.get(name, "ACGT")), 0
        pos = rnd.randint(1, n)
        ops = [(rnd.randint(0, 9), rnd.choice("MMSNI=XHP")), (rnd.randint(0, 7), rnd.choice("ID")), (rnd.randint(0, 9), "M"), (rnd.randint(0, 3), rnd.choice("ID"))]
        if rnd.random() < 0.3:
            pos, ops = 1, ops[1:]
        size = sum(k for k, op in ops if op in "MIS=X")
        repeat = contigs.get(name, "ACGT")[pos - 1:] + rnd.choice(["A", "CAG", "AC", "N"]) * 40
        sam.append((0, i, "\t".join(["r", "0", name, str(pos), "60", "".join(f"{k}{op}" for k, op in ops), "*", "0", "0", repeat[:size] or "*", "*"])))
    want = expected(sam, genome_of(fasta))
    assert len(want) > 60 and any(w["pos"] == 1 for w in want)
    assert_same(run(spark, tmp_path, sam, fasta), want)


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_indels_of_the_tables(spark, tmp_path, source):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], source)
    sam = sorted(r for r in table(folder, "sam_lines") if None not in r)
    fasta = sorted(r for r in table(folder, "ref_fasta") if None not in r)
    want = expected(sam, genome_of(fasta))
    assert_same(run(spark, tmp_path, sam, fasta), want)
    vcf = [r.value.split("\t") for r in spark.read.text(str(tmp_path / "out" / "vcf")).collect() if not r.value.startswith("#")]
    assert sorted((f[0], int(f[1]), f[3], f[4]) for f in vcf) == sorted((w["contig"], w["pos"], w["ref"], w["alt"]) for w in want if w["called"])
