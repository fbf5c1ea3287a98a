"""Draw documents so that their words are distributed as in a target corpus.

A text's features are its runs of neighbouring words, each hashed by CRC-32 into a bucket.  Counts over both corpora
give every bucket a gain, the logarithm of how much more frequent it is in the target.  A document weighs what its
features gain, and a Gumbel value drawn from its id makes the highest scores an importance sample without replacement.

Frequent words and pairs of words make up most of any text.  Their checksums are worked out once and broadcast in
tables of fixed size; all others are computed where they stand.  Both ways give the same buckets, so the
tables affect speed alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readsmith.llm.words import WordReader, Words, both_ends, mix, slices
from readsmith.operators.ordering import global_rank
from readsmith.tables import checkpointed

#: Entries of each broadcast table, and its slots.
HEAD = 1 << 15
SLOTS = 1 << 17
#: Words above this many bytes are never in the tables.
LONGEST_WORD = 16
_FULL = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    """The change of a CRC-32 register for each of its lowest bytes."""
    c = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        c = np.where(c & 1, (c >> 1) ^ np.uint32(0xEDB88320), c >> 1)
    return c


_CRC = _crc_table()


def extend_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Each CRC-32 after the bytes of ``data`` from ``start`` to ``end`` follow."""
    out, length = crc.astype(np.uint32), end - start
    for i in np.flatnonzero(length > 64).tolist():
        out[i] = zlib.crc32(data[start[i]:end[i]].tobytes(), int(out[i]))
    order = np.argsort(np.where(length > 64, 0, -length), kind="stable")  # the longest first, so that the rest ends together
    c, at, lengths = out[order] ^ _FULL, start[order], length[order]
    lengths[lengths > 64] = 0
    for j in range(int(lengths.max(initial=0))):
        n = np.searchsorted(-lengths, -j)
        c[:n] = _CRC[(c[:n] ^ data[at[:n] + j]) & 255] ^ (c[:n] >> 8)
    out[order] = c ^ _FULL
    return out


@dataclass
class Head:
    """Frequent words by the lowest bits of their hash, and frequent pairs by those of their words' numbers.

    Of entries with the same slot one is kept.  ``known`` tells a word apart exactly: both ends and its length.
    """

    slot: np.ndarray
    known: np.ndarray
    crc: np.ndarray
    pair_slot: np.ndarray
    pair: np.ndarray
    pair_crc: np.ndarray

    @staticmethod
    def of(words: list[str], pairs: list[tuple[str, str]]) -> Head:
        encoded = [w.encode() for w in words]
        data, length = np.frombuffer(b"".join(encoded), np.uint8), np.array([len(w) for w in encoded], np.int64)
        end = np.cumsum(length)
        slot = np.full(SLOTS, len(words), np.int32)
        slot[(WordReader().hashes(data, end - length, end) & np.uint64(SLOTS - 1)).astype(np.int64)] = np.arange(len(words))
        known = np.concatenate([both_ends(data, end - length, length), length[None].astype(np.uint64)])
        number = {w: i for i, w in enumerate(words)}
        numbers = np.array([number[a] << 32 | number[b] for a, b in pairs if a in number and b in number], np.int64)
        pair_slot = np.full(SLOTS, len(numbers), np.int32)
        pair_slot[_pair_slots(numbers)] = np.arange(len(numbers))
        pair_crc = [zlib.crc32(encoded[n >> 32] + b" " + encoded[n & 0xFFFFFFFF]) for n in numbers.tolist()]
        last = np.zeros((3, 1), np.uint64)  # what empty slots lead to: it equals no word
        return Head(slot, np.concatenate([known, last], axis=1), np.array([*map(zlib.crc32, encoded), 0], np.uint32),
                    pair_slot, np.append(numbers, -1), np.array([*pair_crc, 0], np.uint32))

    def crcs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's CRC-32 and its number in the table, or -1."""
        entry = self.slot[(words.hash & np.uint64(SLOTS - 1)).astype(np.int64)]
        length = words.end - words.start
        there = (self.known[2, entry] == length.astype(np.uint64)) & (length <= LONGEST_WORD)
        there &= (self.known[:2, entry] == both_ends(words.data, words.start, length)).all(axis=0)
        out, tail = self.crc[entry], np.flatnonzero(~there)
        out[tail] = extend_crc(np.zeros(len(tail), np.uint32), words.data, words.start[tail], words.end[tail])
        return out, np.where(there, entry, -1)

    def pair_crcs(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The CRC-32 of each pair of known words, and which pairs are in the table."""
        numbers = first.astype(np.int64) << 32 | second
        entry = self.pair_slot[_pair_slots(numbers)]
        return self.pair_crc[entry], (self.pair[entry] == numbers) & (first >= 0) & (second >= 0)


def _pair_slots(numbers: np.ndarray) -> np.ndarray:
    return (mix(numbers.astype(np.uint64)) & np.uint64(SLOTS - 1)).astype(np.int64)


def features(column: pa.Array, reader: WordReader, head: Head, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of 1 to ``longest`` words; the words of each text."""
    words = reader.read(column)
    crc, number = head.crcs(words)
    docs, found = [words.doc], [crc]
    for n in range(2, longest + 1):  # each run goes on from the run before its last word
        same = np.flatnonzero(words.doc[:1 - n] == words.doc[n - 1:]) if len(words.doc) >= n else np.zeros(0, np.int64)
        last = same + n - 1
        there = np.zeros(len(same), dtype=bool)
        longer = np.zeros(len(words.doc), np.uint32)
        if n == 2:
            longer[same], there = head.pair_crcs(number[same], number[last])
        same, last = same[~there], last[~there]
        c = crc[same] ^ _FULL
        longer[same] = extend_crc(_CRC[(c ^ 32) & 255] ^ (c >> 8) ^ _FULL, words.data, words.start[last], words.end[last])
        crc = longer
        kept = np.flatnonzero(words.doc[:1 - n] == words.doc[n - 1:]) if len(words.doc) >= n else same
        docs.append(words.doc[kept])
        found.append(crc[kept])
    return np.concatenate(docs), np.concatenate(found) % np.uint32(buckets), words.count


def frequent_runs(texts: DataFrame, longest: int) -> Head:
    """The most frequent words of ``texts`` and, if runs are longer than a word, pairs of words.

    Each part of the corpus reports what makes up one in ``HEAD`` of its words, so nothing as frequent overall is missed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in slices(batches, "text"):
            words = reader.read(batch.column("text"))
            short = words.end - words.start <= LONGEST_WORD
            for n in range(1, min(longest, 2) + 1):
                keys = words.hash if n == 1 else mix(words.hash[:-1] * np.uint64(3) + words.hash[1:])
                fit = np.flatnonzero(short if n == 1 else short[:-1] & short[1:] & (words.doc[:-1] == words.doc[1:]))
                _, at, times = np.unique(keys[fit], return_index=True, return_counts=True)
                often = times * HEAD >= len(words.hash)
                runs = [" ".join(words.text(i, i + n)) for i in fit[at[often]].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([n] * len(runs), pa.int32()), pa.array(runs, pa.string()), pa.array(times[often])], names=["n", "run", "times"])

    counts = texts.select("text").mapInArrow(count, "n int, run string, times long").groupBy("n", "run").agg(F.sum("times").alias("times"))
    top = lambda n: [r["run"] for r in counts.where(F.col("n") == n).orderBy(F.col("times").desc(), "run").limit(HEAD).collect()]
    return Head.of(top(1), [tuple(r.split(" ")) for r in top(2)] if longest > 1 else [])


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """What a feature in each bucket adds to a weight, in thousandths: the logarithm of the smoothed shares' ratio."""
    n = len(target)
    all_documents, all_target = float(sum(documents) + n), float(sum(target) + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target))) for s, t in zip(documents, target)], np.int64)


def importance_weights(documents: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """``documents`` without ``text``, with ``n_words``, ``n_features`` and their ``weight`` under ``target`` (``text``).

    Null and empty texts have no features and weigh 0.  Every row counts, repeated ones too.  An empty corpus is one
    where all buckets are equally rare.  Columns of the documents with one of the three names are replaced.
    """
    spark = documents.sparkSession
    head = spark.sparkContext.broadcast(frequent_runs(documents.select("text").unionByName(target.select("text")), longest))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = WordReader(), np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(features(batch.column("text"), reader, head.value, longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    def totals(texts: DataFrame) -> list[int]:
        out = [0] * buckets
        for r in texts.select("text").mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
            out[r["bucket"]] = r["n"]
        return out

    gains = spark.sparkContext.broadcast(bucket_gains(totals(documents), totals(target)))
    added = ["n_words", "n_features", "weight"]
    others = [c for c in documents.columns if c.lower() not in (*added, "text")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in slices(batches, "text"):
            doc, bucket, words = features(batch.column("text"), reader, head.value, longest, buckets)
            weight = np.bincount(doc, gains.value[bucket], batch.num_rows).astype(np.int64)  # whole numbers, so exact
            columns = [batch.column(c) for c in others] + [pa.array(x.astype(np.int64)) for x in (words, np.bincount(doc, minlength=batch.num_rows), weight)]
            yield pa.RecordBatch.from_arrays(columns, names=others + added)

    schema = documents.select(*others).schema
    for name in added:
        schema = schema.add(name, "long")
    return documents.select(*others, "text").mapInArrow(weigh, schema)


def resample(documents: DataFrame, target: DataFrame, percent: int, seed: int = 2024, least_words: int = 20, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score, rank``; ``percent`` of those with ``least_words`` are drawn.

    The drawn ones have a rank from 1 on, by falling ``score`` and then by ``doc_id``; the others' is null.  A document
    without an id is scored like one with an empty id and comes last among equals.  Rows that repeat an id may each be drawn.
    """
    weighed = importance_weights(documents.select("doc_id", "text"), target, longest, buckets)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    fit = F.col("n_words") >= least_words
    ranked = global_rank(scored.where(fit), [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), "n_features"])
    drawn = percent * scored.where(fit).count() // 100
    rows = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")
