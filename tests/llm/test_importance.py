import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from readsmith.llm import importance
from readsmith.llm.queries import benchmark_like_sample


def runs(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, longest, percent, buckets=10_000, least=20):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = (Counter(bucket(r) for text in texts for r in runs(text, longest)[1]) for texts in ([x[1] for x in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    out = []
    for d, text in docs:
        words, found = runs(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in found)
        out.append([d, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    fit = sorted((x for x in out if x[5] >= least), key=lambda x: (-x[3], x[0] is None, x[0] or 0, x[1]))
    for rank, x in enumerate(fit[:percent * len(fit) // 100], 1):
        x[4] = rank
    return sorted((tuple(x[:5]) for x in out), key=repr)


@pytest.mark.parametrize("longest", [1, 2, 3])
@pytest.mark.parametrize("head", [4, 1 << 15])
def test_equals_plain_counting(spark, monkeypatch, longest, head):
    monkeypatch.setattr(importance, "HEAD", head)
    rnd = random.Random(longest)
    vocabulary = ["the", "of", "été", "漢字", "A1", "x" * 16, "x" * 17, "y" * 70, "z" * 3000, *(f"w{i}" for i in range(200))]
    text = lambda: "".join(rnd.choice(vocabulary[:rnd.choice([3, 9, 200])]) + rnd.choice([" ", ", ", "\n", "@"]) for _ in range(rnd.randint(0, 60)))
    docs = [(i, text()) for i in range(300)] + [(None, "the of " * 20), (None, None), (7, "the of " * 20), (7, "the of " * 20), (400, ""), (401, "of a very long text " * 60_000)]
    target = [text() for _ in range(40)] + [None, ""]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, weight string, rank int").repartition(5)
    like = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(frame, like, percent=30, longest=longest)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(docs, target, longest, 30)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(i, f"some words {i} " * 10) for i in range(10)], "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs.select("text"), 50).count() == 0
    assert [r.rank for r in importance.resample(docs, docs.select("text").limit(0), 50).orderBy("rank").collect() if r.rank] == [1, 2, 3, 4, 5]


def test_the_sample_of_a_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = benchmark_like_sample(spark, folder)
    assert got.dtypes == [("doc_id", "bigint"), ("n_features", "bigint"), ("weight", "bigint"), ("score", "bigint"), ("rank", "bigint")]
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(docs, target, 1, 10)


def test_checksums_go_on_from_any_state():
    data = np.frombuffer(bytes(range(256)) * 4, np.uint8)
    start, end = np.array([0, 5, 9, 100]), np.array([0, 6, 40, 900])
    first = np.array([zlib.crc32(b"one"), 0, 7, zlib.crc32(b"two")], np.uint32)
    assert importance.extend_crc(first, data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes(), int(c)) for a, b, c in zip(start, end, first)]
