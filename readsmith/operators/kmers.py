"""K-mer counts over reads and over the reference genome.

K-mers of reads are handled as numbers (``readsmith.functions.kmer_codes``); counting is a plain
aggregation, so map-side combining collapses repeated k-mers (adapters, poly-A) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readsmith.functions.dna import canonical_kmer, is_acgt, kmers
from readsmith.functions.kmer_codes import MAX_K, canonical_codes, kmer_text, mixed
from readsmith.sources.fasta import contig_lines
from readsmith.tables import checkpointed


CHUNK = 256


def read_chunks(seq, k: int, chunk: int = CHUNK):
    """Pieces of ``seq`` of ``chunk + k - 1`` characters starting every ``chunk`` characters.

    Every k-mer of the read starts in exactly one piece and lies wholly in it, and
    taking k-mers from short pieces keeps each substring lookup cheap on long reads.
    """
    seq = F.col(seq) if isinstance(seq, str) else seq
    n = F.length(seq)
    starts = F.sequence(F.lit(0), F.greatest(n - k, F.lit(0)), F.lit(chunk))
    return F.when(n >= k, F.transform(starts, lambda i: seq.substr(i + 1, F.lit(chunk + k - 1)))) \
        .otherwise(F.array().cast("array<string>"))


def _read_kmers(records: DataFrame, k: int) -> DataFrame:
    """Every canonical all-ACGT k-mer of every read: ``kmer``."""
    pieces = records.select(F.explode(read_chunks(F.upper("seq"), k)).alias("p"))
    return pieces.select(F.explode(kmers(F.col("p"), k)).alias("w")).where(is_acgt("w")).select(canonical_kmer("w").alias("kmer"))


def coded_kmers(reads: DataFrame, k: int, keys: tuple[str, ...] = (), starts: bool = False) -> DataFrame:
    """Every canonical all-ACGT k-mer of every read as a number: ``keys, code``, and where it ``start``s if asked for."""
    keys = list(keys)
    columns = [*keys, "code", *(["start"] if starts else [])]
    found = T.StructType([*(reads.schema[c] for c in keys), T.StructField("code", T.LongType()), *([T.StructField("start", T.IntegerType())] if starts else [])])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, rows, at in canonical_codes(batch.column("seq"), k):
                values = [batch.column(c).take(pa.array(rows)) for c in keys] + [pa.array(codes)] + ([pa.array(at.astype("int32"))] if starts else [])
                yield pa.RecordBatch.from_arrays(values, names=columns)

    return reads.select(*keys, "seq").mapInArrow(each, found)


def read_kmer_counts(records: DataFrame, k: int = 21) -> DataFrame:
    """Occurrences of each canonical all-ACGT k-mer over all reads: ``kmer, occurrences``."""
    if k > MAX_K:
        return _read_kmers(records, k).groupBy("kmer").agg(F.count(F.lit(1)).alias("occurrences"))
    counts = coded_kmers(records, k).groupBy("code").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select(kmer_text(F.col("code"), k).alias("kmer"), "occurrences")


def frequent_kmers(records: DataFrame, k: int = 21, min_count: int = 5) -> DataFrame:
    """Canonical k-mers with at least ``min_count`` occurrences."""
    return read_kmer_counts(records, k).where(F.col("occurrences") >= min_count)


def top_kmers(records: DataFrame, k: int = 21, top: int = 20, cells: int = 1 << 20) -> DataFrame:
    """The ``top`` most frequent canonical k-mers (``k`` up to 31) and their counts: ``kmer, est_count``.

    K-mers are first counted by hash in ``cells`` cells, a table of fixed size however many there are.  The k-mers in
    the fullest cells give a count that the result must reach.  Only cells that reach it can hold such k-mers, so
    only theirs are counted one by one.  Nothing is missed, and counts are exact.
    """
    reads = checkpointed(records.select("seq"))  # read up to three times

    def cells_of(codes: np.ndarray) -> np.ndarray:
        return (mixed(codes) % np.uint64(cells)).astype(np.int64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(cells, np.int64)
        for batch in batches:
            for codes, _, _ in canonical_codes(batch.column("seq"), k):
                np.add.at(sizes, cells_of(codes), 1)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used])], names=["cell", "size"])

    sizes = checkpointed(reads.mapInArrow(fill, "cell long, size long").groupBy("cell").agg(F.sum("size").alias("size")))

    def leading(of: DataFrame) -> DataFrame:
        chosen = np.zeros(cells, bool)
        chosen[of.select("cell").toArrow()["cell"].to_numpy()] = True

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for codes, _, _ in canonical_codes(batch.column("seq"), k):
                    yield pa.RecordBatch.from_arrays([pa.array(codes[chosen[cells_of(codes)]])], names=["code"])

        counts = reads.mapInArrow(count, "code long").groupBy("code").agg(F.count(F.lit(1)).alias("occurrences"))
        return counts.orderBy(F.col("occurrences").desc(), F.col("code")).limit(top)

    fullest = leading(sizes.orderBy(F.col("size").desc(), "cell").limit(50 * top))
    known = fullest.agg(F.count(F.lit(1)).alias("n"), F.min("occurrences").alias("least")).first()
    least = known["least"] if known["n"] == top else 0
    return leading(sizes.where(F.col("size") >= least)).select(kmer_text(F.col("code"), k).alias("kmer"), F.col("occurrences").cast("double").alias("est_count"))


def reference_kmer_index(tiled: DataFrame, k: int = 24, tile: int = 256, min_count: int = 2) -> DataFrame:
    """Canonical k-mers of the forward strand of every contig occurring at least ``min_count`` times."""
    n_pos = F.least(F.lit(tile), F.col("contig_length") - F.col("start") - k + 1)
    t = tiled.where(n_pos > 0).select(
        "bases", F.explode(F.sequence(F.lit(0).cast("long"), (n_pos - 1).cast("long"))).alias("i"))
    w = t.select(F.col("bases").substr(F.col("i") + 1, F.lit(k)).alias("w")).where(is_acgt("w"))
    return w.groupBy(canonical_kmer("w").alias("kmer")).agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") >= min_count)


def reference_gc_windows(fasta: DataFrame, window: int = 1000) -> DataFrame:
    """Per contig and window: A/C/G/T bases, G/C bases and the GC share."""
    from readsmith.sources.fasta import contig_headers

    lines = contig_lines(fasta).withColumn("text", F.upper("text")).withColumn("_n", F.length("text"))
    lo = F.floor(F.col("offset") / window)
    hi = F.floor((F.col("offset") + F.col("_n") - 1) / window)
    parts = lines.select("header_no", "offset", "text", F.explode(F.sequence(lo, hi)).alias("bin"))
    a = F.greatest(F.col("bin") * window, F.col("offset")) - F.col("offset")
    b = F.least(F.col("bin") * window + window, F.col("offset") + F.length("text")) - F.col("offset")
    piece = F.col("text").substr(a + 1, b - a)
    parts = parts.select("header_no", "bin", piece.alias("p"))
    acgt = F.length("p") - F.length(F.translate("p", "ACGT", ""))
    gc = F.length("p") - F.length(F.translate("p", "GC", ""))
    agg = parts.groupBy("header_no", "bin").agg(F.sum(acgt).cast("long").alias("acgt"),
                                               F.sum(gc).cast("long").alias("gc"))
    names = contig_headers(fasta).select("header_no", "contig")
    return agg.join(names, "header_no").select(
        "contig", F.col("bin").cast("long").alias("bin"), "acgt", "gc",
        F.when(F.col("acgt") > 0, F.col("gc") / F.col("acgt")).alias("gc_share"))
