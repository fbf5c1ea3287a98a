"""Group near-duplicate texts by SimHash, searched through tables of pivot distances.

A text's fingerprint takes the majority of each bit over the hashes of its word
shingles.  Texts link when their fingerprints differ in at most ``max_distance``
bits, and groups are the connected components of those links.

The search works on distinct fingerprints.  For each, the Hamming distances to
``PIVOTS`` fixed reference fingerprints are tabled.  Two fingerprints cannot be
closer than any of their tabled distances differ, so most pairs are discarded
without comparing them.  Distances over all 64 bits crowd round 32 and would make
a poor join key, hence they are tabled for each of ``max_distance + 1`` parts of
the fingerprint: a linked pair agrees in at least one whole part, and there all
its tabled distances are equal.  That makes the join key.  Pairs met in the join
are discarded by the largest difference of their full distances, and the
survivors are verified bit by bit.

A key shared by more than ``LARGE`` fingerprints is not expanded into pairs: its
members meet at the values one bit away from them, 65 rows each, of which no value
can gather more than 65.  That finds the same links at a cost linear in the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readsmith.llm.words import slices
from readsmith.operators.cluster import connected_components
from readsmith.tables import checkpointed

PIVOTS = 16
#: Members of a key from which on their 65 neighbouring values cost less than their pairs.
LARGE = 130
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    n = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - n + 1]
    spans = list(zip(starts.tolist(), ends[n - 1:].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(spans), 1 << 14):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans[i:i + (1 << 14)]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(texts: DataFrame, shingle: int) -> DataFrame:
    """``texts`` with a ``fingerprint`` (long) in place of ``text``."""
    schema = T.StructType([f for f in texts.schema if f.name != "text"]).add("fingerprint", T.LongType())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in schema[:-1]), pa.array(found, pa.int64())], names=schema.names)

    return texts.mapInArrow(scan, schema)


def _distance(value: Column, pivot: int, part: int = -1) -> Column:
    return F.bit_count(value.bitwiseXOR(F.lit(pivot)).bitwiseAND(F.lit(part))).cast("byte")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``src < dst`` of fingerprints that connect everything ``max_distance`` or fewer bits apart."""
    pivots = np.random.default_rng(SEED).integers(-2**63, 2**63 - 1, PIVOTS).tolist()
    value, cuts = F.col("fingerprint"), np.linspace(0, 64, max_distance + 2).astype(int).tolist()
    parts = [_signed((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    keys = [F.struct(F.lit(i).alias("part"), F.xxhash64(*(_distance(value, p, part) for p in pivots)).alias("key")) for i, part in enumerate(parts)]
    keyed = checkpointed(distinct.select("fingerprint", F.inline(F.array(*keys))))
    met = keyed.join(keyed.groupBy("part", "key").count().where("count > 1"), ["part", "key"])

    few = met.where(F.col("count") <= LARGE).select("part", "key", "fingerprint")
    table = lambda name: F.array(*(_distance(F.col(name), p) for p in pivots))
    pairs = few.withColumnRenamed("fingerprint", "src").join(few.withColumnRenamed("fingerprint", "dst"), ["part", "key"]).where("src < dst")
    pairs = pairs.where(F.array_max(F.zip_with(table("src"), table("dst"), lambda a, b: F.abs(a - b))) <= max_distance) \
        .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance).select("src", "dst")

    around = F.array(value, *(value.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
    gathered = met.where(F.col("count") > LARGE).select("fingerprint").distinct() \
        .select("fingerprint", F.explode(around).alias("near")).groupBy("near").agg(F.collect_set("fingerprint").alias("members"))
    hub = F.array_min("members") if max_distance == 2 else F.when(F.array_contains("members", F.col("near")), F.col("near"))
    stars = gathered.where(F.size("members") > 1).select(hub.alias("hub"), F.explode("members").alias("member")).where("hub != member") \
        .select(F.least("hub", "member").alias("src"), F.greatest("hub", "member").alias("dst"))
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Each row of ``documents`` (``doc_id``, ``text``) with its group.

    Returns ``doc_id``, ``text_hash`` (of the exact text), ``fingerprint`` (long), ``component_id``, the
    smallest doc_id of the group, and ``first``, true for one row of each
    group: that of the smallest doc_id, null ids last.  Words are parted by ASCII white space, A-Z
    counts as a-z.  Texts of fewer than ``shingle`` words are one shingle; those without words, null
    included, have fingerprint 0 and link like any other.  ``max_distance`` is 0, 1 or 2.  Other
    columns are not read.  A group of rows that all lack an id has a null ``component_id``.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    rows = checkpointed(fingerprints(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), shingle)
                        .withColumn("row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min(order).alias("first_row")))
    if max_distance:
        links = checkpointed(_links(distinct, max_distance))
        nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
        linked = connected_components(links, nodes, []).select(F.col("node").alias("fingerprint"), "label")
        member = distinct.join(linked, "fingerprint")
        groups = member.join(member.groupBy("label").agg(F.min("first_row").alias("group_row")), "label").select("fingerprint", "group_row")
        distinct = distinct.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("group_row", "first_row").alias("first_row"))
        distinct = checkpointed(distinct)
    return rows.join(distinct, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first_row.doc_id").alias("component_id"), (F.col("row") == F.col("first_row.row")).alias("first"))


def one_of_each_group(documents: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, all columns kept."""
    grouped = near_duplicate_groups(documents, shingle, max_distance)
    copies = grouped.groupBy(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash")).agg(F.count(F.lit(1)).alias("copies"), F.max("first").alias("first"))
    chosen = checkpointed(copies.where("first").drop("first"))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))  # a struct, whatever its columns are called
    kept = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_hash") == F.col("its_hash")))
    if not chosen.where("copies > 1").isEmpty():  # rows repeated with their id
        kept = kept.where("copies = 1").unionByName(kept.where("copies > 1").dropDuplicates(["its_id", "its_hash"]))
    return kept.select("row.*")
