"""Token counts of whole texts, huge ones included.

Texts above a chunk's length are encoded in overlapping chunks and spliced where
both chunks provably agree; see ``encoding``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from readsmith.llm.encoding import CHUNK, OVERLAP, Encoder, shared_encoder
from readsmith.llm.words import slices


def count_tokens(documents: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of ``text``.

    ``tokenizer`` is the content of a byte-level BPE file of the tokenizers library; its ids are counted
    without begin, end or added special tokens.  A null text counts as empty: 0 and 0.
    Columns named ``n_bytes`` or ``n_tokens`` are replaced.
    """
    texts = documents.select(*(c for c in documents.columns if c.lower() not in ("text", "n_bytes", "n_tokens")), "text")
    schema = T.StructType(texts.schema.fields[:-1]).add("n_bytes", T.LongType()).add("n_tokens", T.LongType())
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value) if (chunk, overlap) == (CHUNK, OVERLAP) else Encoder(content.value, chunk, overlap)
        for batch in slices(batches, "text"):
            column = batch.column("text")
            sizes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            counts = pa.array([len(x) for x in encoder.many(column)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes, counts], names=schema.names)

    return texts.mapInArrow(scan, schema)
