"""Near-duplicate clusters: reads of one file linked when equal in length and at most one position apart.

No pairs are enumerated.  Exact copies collapse first to one representative.
Two sequences are at most one position apart exactly when they agree after
masking one common position, so each sequence emits a hash of each masked
variant; all sequences sharing a variant form a clique, and linking each to the
clique's smallest member keeps the same connected components with a linear
number of edges.  Every edge is verified on the sequences, so hash collisions
cannot merge clusters.  Components come from iterated min-label propagation
with pointer jumping; each round is checkpointed to cut lineage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readsmith.functions import ship_with_udfs
from readsmith.functions.dna import sequence_differences
from readsmith.tables import checkpointed

ship_with_udfs(__name__)

_BASE = np.uint64(1000003)
_MASK = np.uint64(0x9E3779B97F4A7C15)


def masked_hashes(s: str) -> np.ndarray:
    """Hashes of ``s`` with each position in turn replaced by a mask symbol, in O(len(s)).

    With ``H = sum(c_j * B**(n-1-j))`` (mod 2**64), masking position ``i`` gives
    ``H + (mask - c_i) * B**(n-1-i)``.
    """
    c = np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    n = len(c)
    with np.errstate(over="ignore"):
        pw = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _BASE, dtype=np.uint64)]))[::-1]
        h = np.uint64(0)
        for chunk in range(0, n, 4096):
            h = h + np.sum(c[chunk:chunk + 4096] * pw[chunk:chunk + 4096], dtype=np.uint64)
        out = h + (_MASK - c) * pw
    return out.view(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def masked_hashes_udf(seqs: pd.Series) -> pd.Series:
    return pd.Series([masked_hashes(x).tolist() for x in seqs])


def _variants(seq):
    n_pos = F.instr(seq, "N")
    hashes = masked_hashes_udf(seq)
    indexed = F.transform(hashes, lambda h, i: F.struct(i.alias("i"), h.alias("h")))
    # A sequence with one N can only link by masking that N; with two or more it links to nothing.
    return F.when(n_pos == 0, indexed).otherwise(F.array(F.struct(
        (n_pos - 1).alias("i"), F.element_at(hashes, n_pos).alias("h"))))


def connected_components(edges: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Smallest node id of each node's component.

    ``nodes``: keys + ``node``; ``edges``: keys + ``src, dst`` (undirected).
    Returns keys + ``node, label``.
    """
    both = edges.select(*keys, "src", "dst").unionByName(
        edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = checkpointed(both)
    labels = checkpointed(nodes.select(*keys, "node", F.col("node").alias("label")))
    while True:
        nbr = both.join(labels.withColumnRenamed("node", "dst"), keys + ["dst"]) \
            .groupBy(*keys, F.col("src").alias("node")).agg(F.min("label").alias("_m"))
        step = labels.join(nbr, keys + ["node"], "left") \
            .select(*keys, "node", F.least("label", F.coalesce("_m", "label")).alias("label"))
        hop = step.alias("a").join(step.alias("b"), [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
                                   + [F.col("a.label") == F.col("b.node")], "left") \
            .select(*[F.col(f"a.{k}") for k in keys], F.col("a.node"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        hop = checkpointed(hop)
        changed = hop.join(labels.withColumnRenamed("label", "_old"), keys + ["node"]) \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = hop
        if changed == 0:
            return labels


def near_duplicate_clusters(records: DataFrame) -> DataFrame:
    """Per read: ``cluster_id`` (smallest read_idx in its cluster) and ``cluster_size``."""
    r = records.where(F.length("seq") > 0).select("file_id", "read_idx", F.upper("seq").alias("s"))
    n_count = F.length("s") - F.length(F.replace(F.col("s"), F.lit("N"), F.lit("")))
    linkable = r.where(n_count <= 1)
    # Exact copies (at most one N) are one position apart at most: one representative each.
    reps = linkable.groupBy("file_id", "s").agg(F.min("read_idx").alias("node"), F.count(F.lit(1)).alias("copies"))
    reps = checkpointed(reps)
    # Exact pre-filter: sequences one position apart share their first or their second half,
    # so only sequences whose half is shared by another distinct sequence need variants.
    n = F.length("s")
    halves = reps.select("file_id", "node", n.alias("n"), F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.xxhash64(F.col("s").substr(F.lit(1), F.floor(n / 2))).alias("hh")),
        F.struct(F.lit(1).alias("half"), F.xxhash64(F.col("s").substr(F.floor(n / 2) + 1, n)).alias("hh")))).alias("x")) \
        .select("file_id", "node", "n", "x.half", "x.hh")
    shared = halves.groupBy("file_id", "n", "half", "hh").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    candidates = halves.join(shared, ["file_id", "n", "half", "hh"], "left_semi").select("file_id", "node").distinct()
    cand_reps = reps.join(candidates, ["file_id", "node"], "left_semi")
    var = cand_reps.select("file_id", "node", "s", F.length("s").alias("n"), F.explode(_variants(F.col("s"))).alias("v")) \
        .select("file_id", "node", "n", F.col("v.i").alias("i"), F.col("v.h").alias("h"))
    # Members of a variant group are identical except at one position, so a group holds at most
    # one distinct sequence per letter: collecting it inside the aggregate is bounded.
    groups = var.groupBy("file_id", "n", "i", "h").agg(F.min("node").alias("root"),
                                                     F.collect_set("node").alias("members")) \
        .where(F.size("members") > 1)
    edges = groups.select("file_id", "root", F.explode("members").alias("node")).where(F.col("node") != F.col("root")) \
        .select("file_id", F.col("node").alias("src"), F.col("root").alias("dst")).distinct()
    seqs = reps.select("file_id", "node", "s")
    edges = edges.join(seqs.withColumnRenamed("node", "src").withColumnRenamed("s", "s1"), ["file_id", "src"]) \
        .join(seqs.withColumnRenamed("node", "dst").withColumnRenamed("s", "s2"), ["file_id", "dst"]) \
        .where(sequence_differences("s1", "s2") <= 1).select("file_id", "src", "dst")
    edges = checkpointed(edges)
    # Only sequences with at least one link take part in the iterative search; the rest are alone.
    linked_nodes = edges.select("file_id", F.col("src").alias("node")).unionByName(
        edges.select("file_id", F.col("dst").alias("node"))).distinct()
    found = connected_components(edges, linked_nodes, ["file_id"])
    labels = reps.select("file_id", "node").join(found, ["file_id", "node"], "left") \
        .select("file_id", "node", F.coalesce("label", "node").alias("label"))
    sizes = labels.join(reps.select("file_id", "node", "copies"), ["file_id", "node"]) \
        .groupBy("file_id", "label").agg(F.sum("copies").cast("long").alias("cluster_size"))
    rep_cluster = labels.join(sizes, ["file_id", "label"]).join(reps.select("file_id", "node", "s"), ["file_id", "node"]) \
        .select("file_id", "s", F.col("label").alias("cluster_id"), "cluster_size")
    linked = linkable.join(rep_cluster, ["file_id", "s"]).select("file_id", "read_idx", "cluster_id", "cluster_size")
    alone = r.where(n_count > 1).select("file_id", "read_idx", F.col("read_idx").alias("cluster_id"),
                                        F.lit(1).cast("long").alias("cluster_size"))
    return linked.unionByName(alone)
