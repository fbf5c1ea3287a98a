"""Audit how text filters interact: what each removes in every order, what it repeats, and what it costs.

A text's failures are a row of a mask matrix: zero for each filter it fails, infinity for the others.  An order of
the filters, turned round, says at which step each of them is applied.  The min-plus product of both matrices, where
minimum takes the place of the sum, is the step that removes the text.  Texts with the same failures behave alike, so
they are counted first, and one small matrix product covers the whole corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readsmith.tables import checkpointed

_BLANKS = " \t\n\x0b\f\r"

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on a text that isn't null: few words, repeated words, capitals, symbols."""
    words = F.split(F.btrim(text, F.lit(_BLANKS)), f"[{_BLANKS}]+")
    words = F.when(F.btrim(text, F.lit(_BLANKS)) == "", F.array().cast("array<string>")).otherwise(words)
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts by ``part``, ``mask`` (bit i: filter i fails), ``good`` and ``toxic``: ``n``.

    The last filter fails copies: texts identical to that of a smaller doc_id, told by their SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text).values())), F.lit(0))
    scanned = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = scanned.join(marks, "doc_id", "left").select(
        "doc_id", "digest", "mask", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    kind = ["mask", "part", "good", "toxic"]
    # A frequent text is reduced to a row for each kind of document before its smallest doc_id is sought.
    documents_of = marked.groupBy("doc_id", "digest", *kind).agg(F.count(F.lit(1)).alias("n"))
    texts = documents_of.groupBy("digest", F.col("doc_id").isNull().alias("nameless"), *kind).agg(
        F.min(F.struct("doc_id", "n")).alias("first"), F.sum("n").alias("n"))
    least = F.min("first.doc_id").over(Window.partitionBy("digest", "nameless"))
    originals = F.when(F.col("nameless"), F.col("n")).when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    both = texts.withColumn("originals", originals).groupBy(*kind).agg(F.sum("originals").alias("originals"), F.sum("n").alias("n"))
    copies = F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))
    return both.select("part", "good", "toxic", F.inline(F.array(F.struct("mask", F.col("originals").alias("n")), copies))).where("n > 0")


def removal_steps(size: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All orders of ``size`` filters, and the step (from 0; ``size``: never) at which each order removes each mask."""
    orders = list(itertools.permutations(range(size)))
    places = np.argsort(np.array(orders), axis=1).T  # the inverse of each order: filter by order
    fails = np.arange(1 << size)[:, None] >> np.arange(size) & 1
    costs = np.where(fails == 1, 0, size)
    return orders, np.minimum((costs[:, :, None] + places[None]).min(axis=1), size)


def audit_part(counts: np.ndarray, names: str) -> dict[str, list]:
    """The audit's columns from ``counts`` (all, good and toxic texts by mask), for every order of the filters and step."""
    size = len(names)
    orders, steps = removal_steps(size)
    masks, filters = np.arange(1 << size), np.array(orders)
    lost = np.zeros((3, len(orders), size + 1), dtype=np.int64)
    for total, weight in zip(lost, counts.T):
        np.add.at(total, (np.arange(len(orders))[None], steps), weight[:, None])
    removed = lost[0, :, :size]
    failing = np.array([counts[masks >> f & 1 == 1, 0].sum() for f in range(size)])
    alone = counts[1 << np.arange(size), 0]
    over_all = np.zeros(size, dtype=np.int64)
    np.add.at(over_all, filters, removed)
    return {
        "filter_order": ["".join(names[f] for f in order) for order in orders for _ in order], "step": list(range(1, size + 1)) * len(orders),
        "kept": (counts[:, 0].sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(), "redundant": (failing[filters] - removed).ravel(),
        "unique_fails": alone[filters].ravel(), "good_lost": lost[1, :, :size].ravel(), "toxic_lost": lost[2, :, :size].ravel(), "shapley": over_all[filters].ravel()}


def audit_filters(documents: DataFrame, labels: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What five filters remove from ``documents`` (``doc_id``, ``text``, ``lang``) in each of their 120 orders.

    One row for each ``part`` (language), order and step: documents ``kept`` after it and ``removed`` by it; ``redundant``
    ones fail its filter but are gone already, ``unique_fails`` fail no other; ``good_lost`` and ``toxic_lost`` count the
    removed ones that ``labels`` (``doc_id``, ``quality``, ``toxic``) mark with 1; ``shapley`` is what the filter removes
    over all orders.  A null text is empty and a null language is the part ``""``.  A document without an id is no copy
    and has none.  Rows that repeat a doc_id are counted one by one and aren't copies of each other; labels that repeat one
    count once, with 1 before 0.  Without documents there is no row.  Other columns are not read.
    """
    entry = F.struct("mask", "n", (F.col("n") * F.col("good").cast("int")).alias("good"), (F.col("n") * F.col("toxic").cast("int")).alias("toxic"))
    parts = checkpointed(failure_counts(documents, labels).groupBy("part").agg(F.collect_list(entry).alias("counts")))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((1 << len(names), 3), dtype=np.int64)
                for x in row["counts"]:
                    counts[x["mask"]] += x["n"], x["good"], x["toxic"]
                columns = audit_part(counts, names)
                out = {"part": [row["part"]] * len(columns["step"])} | columns | {"step": pa.array(columns["step"], pa.int32())}
                yield pa.RecordBatch.from_pydict(out)

    return parts.mapInArrow(audit, AUDIT)
