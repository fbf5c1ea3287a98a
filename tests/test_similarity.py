"""Similarity of runs against their whole k-mer sets."""

import os
import random
from collections import defaultdict
from itertools import combinations

from readsmith.operators.reads import reads_table
from readsmith.operators.similarity import _content, run_similarity
from readsmith.plans import queries as q
from readsmith.plans.inputs import Inputs
from tests import brute as B
from tests.helpers import assert_same


def test_runs_compared_by_all_their_kmers(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept, content = B.latest(small), defaultdict(set)
    for r in B.valid(small):
        if r["file_id"] in kept:
            s = r["seq"].upper()
            windows = {s[i:i + 21] for i in range(len(s) - 20)}
            content[int(kept[r["file_id"]].run_id)] |= {min(w, B.revcomp(w)) for w in windows if set(w) <= set("ACGT")}
    names = {int(r.run_id): B.sample_key(r.sample_name) if isinstance(r.sample_name, str) else None for r in B.load(small, "seq_runs").itertuples(index=False)}
    exact = {}
    for a, b in combinations(sorted(r for r in content if content[r]), 2):
        same = names[a] == names[b] if names.get(a) is not None and names.get(b) is not None else None
        exact[a, b] = dict(run_a=a, run_b=b, similarity=len(content[a] & content[b]) / len(content[a] | content[b]), same_sample=same)
    assert_same(q.run_similarity_job(spark, small), list(exact.values()))

    t = Inputs(spark, small)
    reads = reads_table(t.records, t.files, t.runs).select("run_id", "seq")
    reads = reads.unionByName(reads.where(f"run_id = {min(content)}").selectExpr("-1L as run_id", "lower(seq) as seq"))
    rough = {(r.run_a, r.run_b): r.similarity for r in run_similarity(reads, t.runs, sketch=400).collect()}
    assert rough[-1, min(content)] == 1
    assert all(abs(rough[pair] - row["similarity"]) < 0.12 for pair, row in exact.items())


def test_large_runs_keep_a_share_of_their_kmers(spark):
    rnd = random.Random(3)
    text = lambda n: "".join(rnd.choice("ACGT") for _ in range(n))
    once, repeated = [(1, text(500)) for _ in range(40)], [(2, text(500))] * 2000
    found = _content(spark.createDataFrame(once + repeated, "run_id long, seq string"), 21, 4).groupBy("run_id").count()
    counts = dict(found.collect())
    assert 4 <= counts[1] < 1000  # of 19,200
    assert counts[2] == 480  # few for its size, so all of them
