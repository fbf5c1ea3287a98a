import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from readsmith.llm import toxicity
from readsmith.llm.queries import toxicity_verdicts


def test_margins_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    weight, factors, values = rng.normal(size=12), rng.normal(size=(12, 4)), rng.integers(0, 3, (20, 12)) / 2
    for row, got in zip(values, toxicity.margins(0.5, weight, factors, values)):
        there = np.flatnonzero(row)
        pairs = sum(row[i] * row[j] * factors[i] @ factors[j] for i, j in itertools.combinations(there, 2))
        assert got == pytest.approx(0.5 + (row * weight).sum() + pairs)


def test_words_harmless_alone_are_toxic_together(spark):
    rnd = random.Random(5)
    filler = [f"w{i}" for i in range(300)]

    def text(*marks):  # made up for the test
        words = rnd.choices(filler, k=40) + list(marks)
        rnd.shuffle(words)
        return " ".join(words)

    kinds = [((), 0), (("fools",), 0), (("martians",), 0), (("fools", "martians"), 1)]
    rows = [(i, text(*kinds[i % 4][0]), kinds[i % 4][1]) for i in range(2400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 1200], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(docs, labels).collect()}
    unseen = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 1200]
    assert sum(unseen) / len(unseen) > 0.98


def test_odd_rows(spark):
    rows = [(i, "you fool, you" if i % 3 == 0 else "good day", "mine", 1) for i in range(90)]
    rows += [(None, "you fool", "mine", 1), (0, "you fool, you", "mine", 1), (200, None, "mine", 1), (201, "", "mine", 1), (202, "word " * 1_000_000 + "you fool " * 30_000, "mine", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string, label int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(0, 0), (None, 1), (5, None), (999, 1)], "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(docs, labels)
    assert set(scored.columns) == {"doc_id", "text", "toxicity", "label"}
    got = {(r.doc_id, r.text): r.toxicity for r in scored.collect()}
    assert scored.count() == len(rows)
    assert got[(None, "you fool")] > 0.5 > got[(200, None)] == got[(201, "")]
    assert got[(202, rows[-1][1])] > 0.5
    for some in (labels.limit(0), labels.where("toxic = 0")):
        assert len({r.toxicity for r in toxicity.toxicity_scores(docs, some).collect()}) == 1
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity_verdicts(spark, folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    known = got.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").where("held_out")
    right = known.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("all"), F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("toxic")).first()
    assert right["all"] > 0.97 and right["toxic"] > 0.9
