import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np

from readsmith.llm.filter_audit import AUDIT, audit_filters, removal_steps


def brute_force(rows, labels):
    """Apply the filters one after another, in every order, to lists of documents."""
    good, toxic = ({d for d, *marks in labels if d is not None and marks[i] == 1} for i in (0, 1))
    texts = defaultdict(set)
    for d, text, _ in rows:
        if d is not None:
            texts[text or ""].add(d)

    def failures(d, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)), "E": d is not None and min(texts[text]) < d}

    out = set()
    for part in {lang or "" for *_, lang in rows}:
        docs = [(d, failures(d, text)) for d, text, lang in rows if (lang or "") == part]
        found, shapley = [], Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                removed, left = [x for x in left if x[1][f]], [x for x in left if not x[1][f]]
                shapley[f] += len(removed)
                found.append((f, (part, "".join(order), step, len(left), len(removed), sum(x[1][f] for x in docs) - len(removed),
                                  sum(x[1][f] and sum(x[1].values()) == 1 for x in docs), sum(x[0] in good for x in removed), sum(x[0] in toxic for x in removed))))
        out |= {(*row, shapley[f]) for f, row in found}
    return out


def check(spark, docs, labels):
    rows = [(r.doc_id, r.text, r.lang) for r in docs.select("doc_id", "text", "lang").collect()]
    marks = [(r.doc_id, r.quality, r.toxic) for r in labels.collect()]
    got = audit_filters(docs, labels)
    assert ", ".join(f"{n} {t}".replace("bigint", "long") for n, t in got.dtypes) == AUDIT
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, marks)


def test_equals_filtering_step_by_step(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        check(spark, spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet"))


def test_odd_rows(spark):
    many = " ".join(f"w{i}" for i in range(200))
    rows = [(3, many, "en"), (2, many, "de"), (2, many, "en"), (2, many, "en"), (None, many, "en"), (None, many, "en"), (4, None, None), (5, "", ""), (6, "\x0b \x1c \xa0", "en"),
            (7, "a " * 200, "en"), (8, many + " A" * 40, "en"), (9, "É# " + many, "x"), (10, "word " * 300_000, "x"), (11, many, "en")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, mask int, part string")
    labels = spark.createDataFrame([(2, 0, 1), (2, 1, 0), (3, 1, None), (None, 1, 1), (77, 1, 1), (8, 1, 1)], "doc_id long, quality int, toxic int")
    check(spark, docs, labels)
    check(spark, docs, labels.limit(0))
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_steps_are_the_first_failing_filter_of_each_order():
    orders, steps = removal_steps(4)
    for mask, order in itertools.product(range(16), range(len(orders))):
        failing = [i for i, f in enumerate(orders[order]) if mask >> f & 1]
        assert steps[mask, order] == min(failing, default=4)
    assert isinstance(steps, np.ndarray)
