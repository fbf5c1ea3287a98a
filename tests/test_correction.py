"""Read correction against a search through all texts with few changes."""

import os
import random
from itertools import combinations, product

import pytest

from readsmith.operators.correction import correct_reads
from readsmith.plans import queries as q
from tests import brute as B
from tests.test_assembly import solid


def corrected(read, trusted, k, most):
    """The read after all repairs, and the number of changed bases."""
    read, n = read.upper(), len(read)
    good = lambda w: min(w, B.revcomp(w)) in trusted
    covered = {i + j for i in range(n - k + 1) if good(read[i:i + k]) for j in range(k)}
    if not covered:
        return read, 0
    out, total, at = read, 0, 0
    while at < n:
        end = at
        while end < n and end not in covered:
            end += 1
        for changes in range(1, most + 1) if end > at else ():
            ways = []
            for places in combinations(range(at, end), changes):
                for letters in product("ACGT", repeat=changes):
                    if all(read[p] != c for p, c in zip(places, letters)):
                        new = list(read)
                        for p, c in zip(places, letters):
                            new[p] = c
                        new = "".join(new)
                        if all(good(new[i:i + k]) for i in range(max(0, at - k + 1), min(end, n - k + 1))):
                            ways.append(new[at:end])
            if len(ways) == 1:
                out, total = out[:at] + ways[0] + out[end:], total + changes
            if ways:
                break
        at = end + 1
    return out, total


@pytest.mark.parametrize("k,most", [(5, 2), (7, 2), (9, 1)])
def test_equals_a_full_search(spark, k, most):
    rnd = random.Random(k)
    genome = "".join(rnd.choice("ACGT") for _ in range(60 if k == 5 else 250))
    reads = ["", "ACG", "N" * 12, genome[:k], genome[:30].lower()]
    for _ in range(150):
        at = rnd.randrange(len(genome) - 30)
        read = [c if rnd.random() > 0.05 else rnd.choice("ACGTN") for c in genome[at:at + rnd.randint(k, 30)]]
        reads.append("".join(read) if rnd.random() < 0.5 else B.revcomp("".join(read)))
    reads += reads[:20]
    trusted = solid(reads, k, 3)
    frame = spark.createDataFrame([("f", i, r, "x") for i, r in enumerate(reads)], "path string, read_idx long, seq string, corrected string")
    got = {r.read_idx: (r.seq, r.corrected) for r in correct_reads(frame, k, 3, most).collect()}
    want = {i: corrected(r, trusted, k, most) for i, r in enumerate(reads)}
    assert got == want
    assert sum(c > 0 for _, c in want.values()) > 10


def test_planted_errors_are_repaired(spark):
    rnd = random.Random(4)
    genome = "".join(rnd.choice("ACGT") for _ in range(2000))
    clean = [genome[i:i + 400] for i in range(0, 1601, 40)]
    wrong = []
    for read in clean:
        read = list(read)
        for p in (0, 90, 97, 200, 399):
            read[p] = rnd.choice([c for c in "ACGTN" if c != read[p]])
        wrong.append("".join(read))
    frame = spark.createDataFrame([("f", i, r) for i, r in enumerate(clean * 3 + wrong)], "path string, read_idx long, seq string")
    got = {r.read_idx: r for r in correct_reads(frame).collect()}
    for i, read in enumerate(clean * 4):
        assert (got[i].seq, got[i].corrected) == (read, 5 if i >= 3 * len(clean) else 0)
    assert correct_reads(frame.limit(0)).count() == 0


def test_correction_of_the_trimmed_reads(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = B.latest(small)
    reads = {(kept[r["file_id"]].path, r["read_idx"]): r["seq"][:B.std_prefix(r["phred"])].upper() for r in B.valid(small) if r["file_id"] in kept}
    trusted = solid(reads.values(), 21, 3)
    windows = lambda s: [min(s[i:i + 21], B.revcomp(s[i:i + 21])) in trusted for i in range(len(s) - 20)]
    got = q.correct_reads_job(spark, small).collect()
    assert sorted((r.path, r.read_idx) for r in got) == sorted(reads)
    for r in got:
        before = reads[r.path, r.read_idx]
        assert len(r.seq) == len(before) == len(r.phred)
        assert sum(a != b for a, b in zip(r.seq, before)) == r.corrected
        was, now = windows(before), windows(r.seq)
        assert sum(now) > sum(was) if r.corrected else now == was
    assert any(r.corrected for r in got)
