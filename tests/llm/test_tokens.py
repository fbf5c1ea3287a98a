import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from readsmith.llm import simple8b
from readsmith.llm.encoding import Encoder, tokenizer_file
from readsmith.llm.packing import pack_documents, placed_pieces
from readsmith.llm.token_counts import count_tokens
from readsmith.llm.token_files import read_token_files, write_token_files
from readsmith.llm.words import WordReader

PIECES = ["\0", "a", "b", " ", "  ", "\n", " \n", "\t", "é", "'s", "1", "<|endoftext|>", "!!", "the", ".", ",", "_", "　", "\x1c", "漢字", " word", "\xa0", "😀"]


@pytest.fixture(scope="module")
def content():
    return tokenizer_file(None, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(content):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def random_texts(n, length=80, seed=1):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, length))) for _ in range(n)]


def test_ids_equal_the_librarys(content, library):
    texts = random_texts(2000)
    assert [x.tolist() for x in Encoder(content).many(pa.array(texts))] == [library(t) for t in texts]


def test_words_with_equal_hashes_keep_their_own_ids(spark, content, library, tmp_path):
    # Each letter depends on the number of ones in its place's binary form: a word and its mirror image, in which the two
    # letters are swapped, have the same polynomial hash modulo 2^64.
    a = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    b = a.translate(str.maketrans("ab", "ba"))
    column = pa.array([a, b])
    words = WordReader().read(column)
    assert words.hash[0] == words.hash[1]
    texts = [f"one {a} two {b} three", f"see {b}", f"see {a}", "see", f"{b}", f"{a}"]
    assert [x.tolist() for x in Encoder(content).many(pa.array(texts))] == [library(t) for t in texts]
    again = Encoder(content)
    assert [again.ids(t).tolist() for t in texts] == [library(t) for t in texts]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, content).collect()} == {i: len(library(t)) for i, t in enumerate(texts)}
    path = os.path.join(tmp_path, "ids")
    write_token_files(docs, content, 2, path)
    assert {r.doc_id: r.ids for r in read_token_files(spark, path, with_ids=True).collect()} == {i: library(t) + [2] for i, t in enumerate(texts)}
    pieces = placed_pieces(pack_documents(docs, content, end_id=0, capacity=2048)).where("piece = 0 and length < 2048")
    alone = {i: zlib.crc32(np.array(library(t) + [0], "<u4").tobytes()) for i, t in enumerate(texts) if len(library(t)) < 2048}
    assert {r.doc_id: r.ids_crc32 for r in pieces.collect() if r.doc_id in alone} == alone


def test_chunks_splice_to_the_librarys_ids(content, library):
    texts = random_texts(1500, seed=2) + ["x" * 500 + " y", " " * 300 + "z", "no blanks:" * 60]
    assert [x.tolist() for x in Encoder(content, chunk=40, overlap=4).many(pa.array(texts))] == [library(t) for t in texts]


def test_simple8b_round_trip():
    rng = np.random.default_rng(4)
    for n in (0, 1, 59, 60, 1023, 1024, 1025, 5000):
        for top in (1, 2, 1 << 7, 50_000, 1 << 32, 1 << 60):
            ids = rng.integers(0, top, n, dtype=np.uint64) >> rng.integers(0, 12, n).astype(np.uint64)
            words, offsets = simple8b.pack(ids)
            assert simple8b.unpack(words, offsets.astype(np.int64), n).tolist() == ids.tolist()
    assert len(simple8b.pack(np.zeros(1020, np.uint64))[0]) == 17


def test_counts_and_files(spark, content, library, tmp_path):
    texts = random_texts(150) + ["", None, "long text of words " * 20_000]
    rows = [(i * 7 % 151, t, "x") for i, t in enumerate(texts)] + [(5, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)
    counts = {(r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, content).collect()}
    assert counts == {(d, len((t or "").encode()), len(library(t))) for d, t, _ in rows}

    path = os.path.join(tmp_path, "ids")
    write_token_files(docs, content, 2, path)
    got = sorted(read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(d), library(t) + [2]) for d, t, _ in rows)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda d: -1 if d is None else d)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.n_tokens == len(r.ids) for r in got)

    empty = os.path.join(tmp_path, "none")
    write_token_files(docs.limit(0), content, 2, empty)
    assert read_token_files(spark, empty).collect() == []
