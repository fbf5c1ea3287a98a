"""Write a corpus as compact token-id files in document order, and read them back.

A file set is a Parquet folder.  Each row is a run of neighbouring documents: their
ids, the number of tokens of each, and all their token ids in Simple-8b words with
the offset of every block.  ``shard`` and ``run`` give the rows' order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readsmith.llm.encoding import shared_encoder
from readsmith.llm.simple8b import pack, unpack
from readsmith.llm.words import slices

_FILE = "shard int, run int, doc_ids array<long>, n_tokens array<long>, offsets array<int>, words binary"


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order to ``path``.

    ``tokenizer`` is the content of a byte-level BPE file.  Null texts count as empty: they hold only the
    end id.  Null doc_ids come first; repeated ones stay side by side.  Other columns are not read.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(content.value), np.array([end_id], dtype="<u4")
        for run, batch in enumerate(slices(batches, "text")):
            ids = encoder.many(batch.column("text"))
            words, offsets = pack(np.concatenate([x for text in ids for x in (text, end)]))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([batch.column("shard")[0].as_py()], pa.int32()), "run": pa.array([run], pa.int32()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "n_tokens": pa.array([[len(x) + 1 for x in ids]], pa.list_(pa.int64())),
                "offsets": pa.array([offsets], pa.list_(pa.int32())), "words": pa.array([words.astype("<u8").tobytes()], pa.binary())})

    documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .withColumn("shard", F.spark_partition_id()).mapInArrow(encode, _FILE).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document, from the files alone: ``doc_id, start, n_tokens, ids_crc32``, and its ``ids`` on demand.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as little-endian
    unsigned 32-bit integers.
    """
    files = spark.read.schema(_FILE).parquet(path)
    sizes = files.select("shard", "run", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.select("shard", "run", before(Window.partitionBy("shard").orderBy("run")).alias("run_start"))
    placed = files.join(starts, ["shard", "run"]).join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("run_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["n_tokens"], dtype=np.int64)
                ids = unpack(np.frombuffer(row["words"], dtype="<u8"), np.array(row["offsets"], dtype=np.int64), int(n.sum())).astype("<u4")
                ends = np.cumsum(n)
                each = [ids[a:b] for a, b in zip((ends - n).tolist(), ends.tolist())]
                out = [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - n + row["start"]), pa.array(n), pa.array([zlib.crc32(x) for x in each], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    out.append(pa.array(each, pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names=names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return placed.select("doc_ids", "n_tokens", "offsets", "words", "start").mapInArrow(decode, schema)
