"""Assembly against a sequential version that walks the graph."""

import os
import random
from collections import Counter

import pytest

from readsmith.operators.assembly import assemble
from readsmith.operators.kmers import frequent_kmers
from readsmith.plans import queries as q
from tests import brute as B
from tests.helpers import assert_same


def solid(reads, k, least):
    counts = Counter()
    for r in reads:
        r = r.upper()
        for i in range(len(r) - k + 1):
            w = r[i:i + k]
            if set(w) <= set("ACGT"):
                counts[min(w, B.revcomp(w))] += 1
    return {w: n for w, n in counts.items() if n >= least}


def walk(counts, k):
    """Chains of solid k-mers, by following each from k-mer to k-mer."""
    both = set(counts) | {B.revcomp(w) for w in counts}
    name = lambda w: min(w, B.revcomp(w))
    followers = lambda u: [u[1:] + c for c in "ACGT" if u[1:] + c in both]
    leaders = lambda v: [c + v[:-1] for c in "ACGT" if c + v[:-1] in both]

    def joined(u):
        after = followers(u)
        return after[0] if len(after) == 1 and len(leaders(after[0])) == 1 and name(after[0]) != name(u) else None

    def joined_before(v):
        before = leaders(v)
        return before[0] if len(before) == 1 and joined(before[0]) == v else None

    out, seen = [], set()
    for start in sorted(counts):
        if start in seen:
            continue
        u, ring = start, False
        while (before := joined_before(u)) is not None:
            u = before
            if u == start:
                ring = True
                break
        chain = [u]
        while (after := joined(chain[-1])) is not None and after != u:
            chain.append(after)
        seen |= {name(w) for w in chain}
        strands = [chain, [B.revcomp(w) for w in reversed(chain)]]
        cuts = [s[i:] + s[:i] for s in strands for i in (range(len(s)) if ring else [0])]
        seq = min(c[0] + "".join(w[-1] for w in c[1:]) for c in cuts)
        out.append(dict(seq=seq, length=len(seq), coverage=sum(counts[name(w)] for w in chain) / len(chain)))
    assert sum(r["length"] - k + 1 for r in out) == len(counts)
    return out


@pytest.mark.parametrize("k", [3, 5, 7, 11])
def test_chains_equal_a_walk_through_the_graph(spark, k):
    rnd = random.Random(k)
    rings = ["".join(rnd.choice("ACGT") for _ in range(n)) for n in (1, 2, 3, 9, 40, 200)]
    genome = ["".join(rnd.choice("ACGT") for _ in range(n)) for n in (k, k + 1, 60, 300 if k > 5 else 20)]
    reads = genome + [r * (2 + 2 * k // len(r)) for r in rings[rnd.randint(0, 2):]] + ["ACGTN" * 5, "acgtacgg", "", "A" * (k - 1), "AT" * k, genome[2][:30] + B.revcomp(genome[2][:30])]
    counts = solid(reads, k, 1)
    rows = spark.createDataFrame(list(counts.items()), "kmer string, occurrences long")
    assert_same(assemble(rows, k), walk(counts, k))


def test_long_rings_and_no_reads(spark):
    rnd = random.Random(1)
    ring = "".join(rnd.choice("ACGT") for _ in range(3000))
    reads = [(ring + ring)[i:i + 80] for i in range(0, 3000, 7)]
    counts = solid(reads, 31, 1)
    frame = spark.createDataFrame([(r,) for r in reads + [B.revcomp(r) for r in reads]], "seq string")
    found = assemble(frequent_kmers(frame, 31, 2), 31)
    assert_same(found, walk({w: 2 * n for w, n in counts.items()}, 31))
    assert found.first().length == 3030
    assert assemble(frequent_kmers(frame.limit(0), 31, 2), 31).count() == 0


def test_assembly_of_the_trimmed_reads(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = B.latest(small)
    reads = [r["seq"][:B.std_prefix(r["phred"])] for r in B.valid(small) if r["file_id"] in kept]
    assert_same(q.assemble_reads_job(spark, small), walk(solid(reads, 31, 3), 31))
