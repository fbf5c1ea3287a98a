import numpy as np
from pyspark.sql import functions as F

from readsmith.llm import top_k


def brute(rows, k):
    vectors = {i: np.floor(np.array(v, dtype=np.float64) * 1024).astype(np.int64) for i, v in rows}
    out = []
    for q in vectors:
        if q % 10 == 0:
            scored = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    return sorted(out)


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTORS_PER_TREE", 300)
    monkeypatch.setattr(top_k, "QUERIES_PER_TREE", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.1 * rng.normal(size=8)).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(1500, 1900)] + [(i, [0.0] * 8) for i in range(1900, 1950)] + [(i, [1.0, float(i)]) for i in range(2000, 2011)]
    odd = [(5000, None), (5010, [None, 1.0]), (5020, [float("nan")] * 8), (5030, [float("inf")] * 8), (None, [1.0] * 8), (5040, []), rows[20]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = top_k.nearest(df.withColumn("rank", F.lit("x")), F.col("vec_id") % 10 == 0, k=10)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 10)
    assert top_k.nearest(df.limit(0), F.lit(True)).collect() == []


def test_a_node_covers_its_points():
    vectors = np.random.default_rng(1).normal(size=(700, 5))
    open_nodes, leaves = [(top_k.cover_tree(vectors), None)], []
    while open_nodes:
        node, _ = open_nodes.pop()
        leaves += node.points.tolist()
        assert (np.linalg.norm(vectors[node.points] - node.centre, axis=1) <= node.radius + 1e-9).all()
        open_nodes += [(c, node) for c in node.children]
    assert sorted(leaves) == list(range(700))
