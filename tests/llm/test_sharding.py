import glob
import random
import zlib
from collections import Counter

from readsmith.llm import queries, sharding
from readsmith.llm.sharding import communication_matrix, hypergeometric, shard_rows


def test_draws_follow_the_hypergeometric_law():
    rng, n = random.Random(1), 40_000
    seen = Counter(hypergeometric(rng, 5, 7, 4) for _ in range(n))
    choose = {0: 35, 1: 175, 2: 210, 3: 70, 4: 5}  # of 495 hands
    assert all(abs(seen[k] / n - ways / 495) < 0.01 for k, ways in choose.items())
    big = [hypergeometric(rng, 3_000_000, 7_000_000, 1_000_000) for _ in range(50)]
    assert abs(sum(big) / 50 - 300_000) < 500 and len(set(big)) > 40


def test_matrix_sums():
    parts, shards = [10, 0, 3, 500], [128, 128, 128, 129]
    matrix = communication_matrix(parts, shards, 3)
    assert [sum(line) for line in matrix] == parts
    assert [sum(column) for column in zip(*matrix)] == shards


def test_shards_are_even_gapless_and_whole(spark):
    rows = [(i % 40 if i % 3 else None, "same") for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, shard string").repartition(7)
    got = shard_rows(df, 16).collect()
    assert Counter(r.doc_id for r in got) == Counter(d for d, _ in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {s: sorted(r.slot for r in got if r.shard == s) for s in sizes} == {s: list(range(n)) for s, n in sizes.items()}


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(1,), (2,)], "a long")
    assert sorted(r.slot for r in shard_rows(df, 16).collect()) == [0, 0]
    assert shard_rows(df.limit(0), 16).collect() == []


def test_shards_hold_the_whole_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "new_work_dir", lambda _, label: str(tmp_path / label))
    monkeypatch.setattr(queries, "new_work_dir", lambda _, label: str(tmp_path / label))
    monkeypatch.setattr(sharding, "ORDERED_ROWS", 5)
    rows = [(i, f"text {i} é" if i % 9 else None, "en") for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.even_shards(spark, str(tmp_path)).collect()
    texts = {i: (text or "").encode() for i, text, _ in rows}
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == [(i, len(t) + 1, zlib.crc32(t)) for i, t in texts.items()]
    assert len(glob.glob(str(tmp_path / "shards" / "shard=*"))) == 16
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert {tuple(r) for r in stored.select("doc_id", "text", "lang").collect()} == set(rows)
    assert {(r.doc_id, r.shard, r.slot) for r in got} == {(r.doc_id, r.shard, r.slot) for r in stored.collect()}
    places = Counter((r.shard, r.slot) for r in got)
    assert set(places.values()) == {1} and max(slot for _, slot in places) == 18
