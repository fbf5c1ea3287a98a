import random

from readsmith.llm.quality import quality_scores


def test_held_out_accuracy_and_odd_rows(spark):
    """The texts are made up: plain sentences, and the same in capitals, repeated or full of symbols."""
    rnd = random.Random(1)
    words = ["river", "stone", "of", "the", "green", "light", "morning", "walks", "été", "slow"]
    plain = lambda: " ".join(rnd.choice(words) for _ in range(rnd.randint(3, 150))).capitalize() + "."
    poor = [lambda: plain().upper() + "!!", lambda: " ".join(w + rnd.choice(["###", "$$$"]) for w in plain().split()), lambda: (rnd.choice(words) + " ") * 40]
    rows = [(i, rnd.choice(poor)() if i % 5 == 0 else plain()) for i in range(1200)]
    docs = spark.createDataFrame(rows + [(5000, None), (5001, ""), (None, "River."), rows[3]], "doc_id long, text string").selectExpr("*", "'x' as score", "1 as label")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(800)] + [(None, 1), (900, None), (3, 1), (10**6, 0)], "doc_id long, quality int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == 1204 and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.doc_id is not None and 800 <= r.doc_id < 1200]
    assert sum((r.score >= 0.7) == (r.doc_id % 5 > 0) for r in tested) >= 0.97 * len(tested)
    assert len({r.score for r in got if r.doc_id in (5000, 5001)}) == 1


def test_without_labels_of_both_classes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert len({r.score for r in quality_scores(docs, labels).collect()}) == 1
    assert len({r.score for r in quality_scores(docs, labels.limit(0)).collect()}) == 1
    assert quality_scores(docs.limit(0), labels).collect() == []
