"""Find benchmark passages in a training corpus by winnowing.

A passage of ``WINDOW`` words counts as shared.  Both sides are fingerprinted:
of every ``WINDOW - GRAM + 1`` neighbouring ``GRAM``-word hashes the smallest is
kept.  Two equal passages of ``WINDOW`` words hold the same hashes, hence keep the
same smallest one: joining the kept fingerprints misses no shared passage.  Each
match is then extended word by word in both directions, which also discards
hash collisions, and counts if the shared span is long enough.  A benchmark item
of fewer than ``WINDOW`` words is a single fingerprint over all of its words.

The benchmark's fingerprints are first folded into a bit table of fixed size.
The corpus is read once; only fingerprints that the table may hold leave that
scan, so what is shuffled follows the matches and not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from readsmith.llm.words import WordReader, Words, grams, slices
from readsmith.tables import checkpointed

WINDOW = 10
GRAM = 4
#: Bits of the table that pre-selects corpus fingerprints: one megabyte, whatever the benchmark's size.
TABLE_BITS = 1 << 23

_NONE = np.uint64(2**64 - 1)
#: A fingerprint with the words next to it: as many as a passage through it can reach.
_PRINT = T.StructType([
    T.StructField("hash", T.LongType()), T.StructField("size", T.IntegerType()), T.StructField("pos", T.LongType()),
    *(T.StructField(name, T.ArrayType(T.StringType())) for name in ("before", "gram", "after"))])


def _slide(a: np.ndarray, n: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``n`` values."""
    width, out = 1, a
    while width < n:
        step = min(width, n - width)
        out = pick(out[:-step], out[step:])
        width += step
    return out


def winnow(h: np.ndarray, valid: np.ndarray, keep_of: int) -> np.ndarray:
    """Positions whose hash is the smallest of some run of ``keep_of`` hashes (all of them in a shorter array)."""
    if len(h) < keep_of:
        return np.flatnonzero(valid)
    h = np.where(valid, h, _NONE)
    pad = np.zeros(keep_of - 1, dtype=np.uint64)
    smallest = np.concatenate([pad, _slide(h, keep_of, np.minimum), pad])
    return np.flatnonzero(valid & (_slide(smallest, keep_of, np.maximum) == h))


def _with_context(words: Words, pos: np.ndarray, h: np.ndarray, size: int, around: int) -> Iterator[tuple[int, dict]]:
    first = np.concatenate([[0], np.cumsum(words.count)])
    for p, value, doc in zip(pos.tolist(), h[pos].view(np.int64).tolist(), words.doc[pos].tolist()):
        lo, hi = int(first[doc]), int(first[doc + 1])
        yield doc, {"hash": value, "size": size, "pos": p - lo, "before": words.text(max(lo, p - around), p),
                    "gram": words.text(p, p + size), "after": words.text(p + size, min(hi, p + size + around))}


def fingerprints(texts: DataFrame, window: int, gram: int, short: list[int] | None, table=None) -> DataFrame:
    """``texts`` with ``n_words`` and ``prints`` (array of kept fingerprints) instead of ``text``.

    ``short`` lists the lengths of shorter passages to look for besides; None
    treats the texts as benchmark items, each shorter one as one passage.  With
    ``table``, a broadcast bit table, only fingerprints that it may hold are kept.
    """
    schema = T.StructType([f for f in texts.schema if f.name != "text"]).add("n_words", "long").add("prints", T.ArrayType(_PRINT))
    arrow = to_arrow_type(T.ArrayType(_PRINT))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        bits = None if table is None else np.frombuffer(table.value, dtype=np.uint64)
        for batch in slices(batches, "text"):
            words = reader.read(batch.column("text"))
            prints: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            lengths = np.unique(words.count[words.count < window]).tolist() if short is None else short
            for size, whole in [(gram, False), *((n, True) for n in lengths if n)]:
                h, valid = grams(words, size, seed=int(whole))
                if short is None:
                    of = words.count[words.doc[:len(h)]]
                    valid = valid & (of == size if whole else of >= window)
                pos = np.flatnonzero(valid) if whole else winnow(h, valid, window - gram + 1)
                if bits is not None:
                    at = h[pos] & np.uint64(TABLE_BITS - 1)
                    pos = pos[(bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0]
                for doc, found in _with_context(words, pos, h, size, 0 if whole else window - gram):
                    prints[doc].append(found)
            kept = [batch.column(f.name) for f in schema[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(words.count, pa.int64()), pa.array(prints, arrow)], names=schema.names)

    return texts.mapInArrow(scan, schema)


def _bit_table(prints: DataFrame):
    """A broadcast table with a bit set for each fingerprint; at most ``TABLE_BITS`` bits reach the driver."""
    at = F.col("hash").bitwiseAND(F.lit(TABLE_BITS - 1))
    words = prints.groupBy(F.shiftright(at, 6).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).collect()
    table = np.zeros(TABLE_BITS // 64, dtype=np.int64)
    for r in words:
        table[r["word"]] = r["bits"]
    return prints.sparkSession.sparkContext.broadcast(table.tobytes())


def _agreeing(a: Column, b: Column) -> Column:
    """How many leading entries two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_difference = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Each row of ``documents`` with what it shares with ``benchmark``.

    ``documents`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.  Adds
    ``n_words``, ``n_hit`` (words inside a shared passage), ``n_items`` (items
    with a shared passage) and ``item_ids`` (their ids as strings, sorted).  Words
    are runs of digits, letters and non-ASCII characters; A-Z counts as a-z.

    A null or empty text has no words and no hits.  An item without words matches
    nothing; one without an id marks words but is not listed.  Repeated rows are judged each on their own,
    and repeated items count once by id.  All columns but ``text`` are kept as they are; columns of the
    four added names are replaced.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must lie between 1 and window")
    item = fingerprints(benchmark.select("item_id", "text"), window, gram, None)
    item = checkpointed(item.select("item_id", F.least("n_words", F.lit(window)).alias("need"), F.inline("prints")).select(
        "item_id", "need", "hash", "size", F.reverse("before").alias("item_before"), F.col("gram").alias("item_gram"),
        F.col("after").alias("item_after")).distinct())
    short = [r["size"] for r in item.where(F.col("need") < window).select("size").distinct().collect()]  # below window, so few

    kept = [c for c in documents.columns if c.lower() not in ("text", "n_words", "n_hit", "n_items", "item_ids")]
    texts = documents.select(F.struct(*kept).alias("kept") if kept else F.lit(0).alias("kept"), "text")
    scanned = checkpointed(fingerprints(texts, window, gram, sorted(short), _bit_table(item))
                           .withColumn("row", F.monotonically_increasing_id()))
    met = scanned.select("row", F.inline("prints")).join(item, ["hash", "size"]).where(F.col("gram") == F.col("item_gram"))
    left, right = _agreeing(F.reverse("before"), F.col("item_before")), _agreeing(F.col("after"), F.col("item_after"))
    spans = checkpointed(met.select("row", "item_id", "need", (F.col("pos") - left).alias("start"), (F.col("pos") + F.col("size") + right).alias("end"))
                         .where(F.col("end") - F.col("start") >= F.col("need")).distinct())
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = spans.select("row", "start", "end").distinct().withColumn("upto", F.coalesce(F.max("end").over(before), F.lit(0)))
    hit = covered.groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "upto"))).alias("n_hit"))
    ids = spans.select("row", "item_id").distinct().groupBy("row").agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("item_ids"))
    none = F.array().cast("array<string>")
    return scanned.select("row", "kept", "n_words").join(hit.join(ids, "row"), "row", "left").select(
        *([F.col("kept.*")] if kept else []), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("item_ids", none)).cast("long").alias("n_items"), F.coalesce("item_ids", none).alias("item_ids"))
