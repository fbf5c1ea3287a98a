"""Exact top-k search by inner product with a dual-tree traversal of cover trees.

Vectors and queries are dealt into blocks, and each block gets a cover tree: a
node's points lie within its radius of its centre, and its children's centres cover them at
half that radius.  For a pair of nodes no inner product can exceed

    <q, p> + |q| * r_p + |p| * r_q + r_q * r_p

with their centres and radii.  The pair is pruned if that is below the worst k-th
score among the node's queries, so whole groups of queries skip whole groups
of vectors.  Every block of queries meets every tree; their best rows are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readsmith.tables import checkpointed

VECTORS_PER_TREE = 4096
QUERIES_PER_TREE = 1024
LEAF = 64


@dataclass
class Node:
    centre: np.ndarray
    norm: float
    radius: float
    points: np.ndarray  # rows of the block; of a leaf only
    children: list[Node]


def cover_tree(vectors: np.ndarray, leaf: int = LEAF) -> Node:
    """A cover tree over the rows of ``vectors``."""
    def node(centre: np.ndarray, rows: np.ndarray, distance: np.ndarray) -> Node:
        return Node(centre, float(np.linalg.norm(centre)), float(distance.max(initial=0)), rows, [])

    root = node(vectors[0], np.arange(len(vectors)), np.linalg.norm(vectors - vectors[0], axis=1))
    open_nodes = [root]
    while open_nodes:
        top = open_nodes.pop()
        if len(top.points) <= leaf or not top.radius:
            continue
        rows, centre, loose = top.points, top.centre, []
        while len(rows):
            distance = np.linalg.norm(vectors[rows] - centre, axis=1)
            near = distance <= top.radius / 2
            if near.sum() > leaf // 8 or not top.children:
                top.children.append(node(centre, rows[near], distance[near]))
                open_nodes.append(top.children[-1])
            else:
                loose.append(rows[near])
            rows, distance = rows[~near], distance[~near]
            if len(rows):
                centre = vectors[rows[distance.argmax()]]
        if loose:  # points far from all others stay together, in leaves round the parent's centre
            rest = np.concatenate(loose)
            for at in range(0, len(rest), leaf):
                some = rest[at:at + leaf]
                middle = vectors[some].mean(axis=0)
                top.children.append(node(middle, some, np.linalg.norm(vectors[some] - middle, axis=1)))
        top.points = rows
    return root


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best vectors but its own; the smaller id wins a tie.

    Free places have the score ``-inf``.  Scores are exact while they stay below 2**53.
    """
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    pairs = [(np.inf, cover_tree(queries), cover_tree(vectors))]

    def bound(q: Node, p: Node) -> float:
        most = float(q.centre @ p.centre) + q.norm * p.radius + p.norm * q.radius + q.radius * p.radius
        return most + 1e-9 * (q.norm + q.radius) * (p.norm + p.radius)  # room for rounding

    def worst(q: Node) -> float:
        if len(q.points):
            return best[q.points, -1].min()
        return min(map(worst, q.children))

    while pairs:
        most, q, p = pairs.pop()
        if most < worst(q):
            continue
        if len(q.points) and len(p.points):
            scores = queries[q.points] @ vectors[p.points].T
            scores[query_ids[q.points, None] == ids[None, p.points]] = -np.inf
            hopeful = np.flatnonzero((scores >= best[q.points, -1:]).any(axis=1))
            rows = q.points[hopeful]
            all_scores = np.concatenate([best[rows], scores[hopeful]], axis=1)
            all_ids = np.concatenate([best_ids[rows], np.broadcast_to(ids[p.points], (len(rows), len(p.points)))], axis=1)
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
            continue
        of = [(q, c) for c in p.children] if not p.points.size and (q.points.size or p.radius > q.radius) else [(c, p) for c in q.children]
        pairs += sorted(((bound(a, b), a, b) for a, b in of), key=lambda x: x[0])  # the most promising pair next
    return best_ids, best


def _blocks(vectors: DataFrame, size: int, names: tuple[str, str, str]) -> DataFrame:
    """Vectors of one length gathered into blocks of about ``size`` rows."""
    counts = {r["dim"]: -(-r["count"] // size) for r in vectors.groupBy("dim").count().collect()}  # one row for each length
    per_dim = F.coalesce(*(F.when(F.col("dim") == d, n) for d, n in counts.items()), F.lit(1))
    block = F.pmod(F.xxhash64("vec_id", "vector"), per_dim)
    return vectors.groupBy("dim", block.alias(names[0])).agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows")) \
        .select("dim", names[0], F.col("rows.vec_id").alias(names[1]), F.flatten("rows.vector").alias(names[2]))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers); a component x counts as
    floor(``scale`` * x).  Returns ``query_id, rank, vec_id, score``.  A row is never its own result, ties go to the
    smaller id, and fewer rows come back if there are fewer.  Rows whose id or vector is null, or whose vector
    holds a null or non-finite component, take no part; vectors only meet others of the same length.
    A row repeated with its id counts once.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False))).where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable) \
        .select("vec_id", "_query", F.size("embedding").alias("dim"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    rows = checkpointed(rows.distinct())
    trees = checkpointed(_blocks(rows, VECTORS_PER_TREE, ("tree", "ids", "points")))
    queries = _blocks(rows.where("_query"), QUERIES_PER_TREE, ("part", "query_ids", "queries"))
    met = queries.join(trees.groupBy("dim").agg(F.collect_list("tree").alias("trees")), "dim").withColumn("tree", F.explode("trees")).drop("trees") \
        .repartition("dim", "tree", "part").join(trees, ["dim", "tree"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                of = lambda name: batch.column(name)[i].values.to_numpy(zero_copy_only=False)
                dim, query_ids, ids = batch.column("dim")[i].as_py(), of("query_ids"), of("ids")
                found, scores = search(of("queries").reshape(-1, dim), query_ids, of("points").reshape(-1, dim), ids, k)
                there = scores > -np.inf
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, there.sum(axis=1))), pa.array(found[there]), pa.array(scores[there].astype(np.int64))],
                                                 names=["query_id", "vec_id", "score"])

    found = met.select("dim", "query_ids", "queries", "ids", "points").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
