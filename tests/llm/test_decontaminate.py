import random
import re

from readsmith.llm.decontaminate import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(text, items):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item_id, item in items:
        item = WORD.findall(lower(item))
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_search_of_every_window(spark):
    rnd = random.Random(5)
    vocabulary = ["alpha", "Beta", "été", "x1", "of", "the", "漢字"]
    some = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, some(rnd.choice([2, 3, 5, 9, 10, 11, 30]))) for i in range(25)] + [(90, None), (91, ""), (92, "..!")]
    items += [(93, items[0][1]), items[1]]
    docs = [(i, some(rnd.choice([0, 1, 4, 9, 10, 60]))) for i in range(60)]
    docs += [(i, some(20) + " " + rnd.choice(items[:25])[1].upper() + "; " + some(15)) for i in range(60, 120)]
    docs += [(200, None), (201, ""), (202, items[3][1]), (202, items[3][1]), (None, some(40)), (203, "word " * 50_000 + items[4][1])]
    left = spark.createDataFrame([(d, t, "a") for d, t in docs], "doc_id long, text string, n_hit string")
    got = benchmark_hits(left, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = sorted(str((d, *expected(t, items))) for d, t in docs)
    assert sorted(str((r.doc_id, r.n_words, r.n_hit, r.item_ids)) for r in got) == want
    assert all(r.n_items == len(r.item_ids) for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_hits(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in benchmark_hits(docs, items.limit(0)).collect()] == [0]
    assert [r.n_hit for r in benchmark_hits(docs, items).collect()] == [2]
