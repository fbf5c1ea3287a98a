import random

import xxhash
from pyspark.sql import functions as F

from readsmith.llm import simhash
from readsmith.llm.simhash import near_duplicate_groups, one_of_each_group


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most=2):
    """Smallest index reachable from each fingerprint."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(3)
    word = lambda: rnd.choice(["one", "Two", "été", "x-1", "漢", "seven"]) + str(rnd.randint(0, 30))
    base = [" ".join(word() for _ in range(200)) for _ in range(25)]
    texts = [*base, *(b.replace(" ", rnd.choice(["\n", " ", "  "]), 3) + " " + word() for b in base for _ in range(4)),
             *(b.upper() for b in base[:3]), "", None, " \t", "one", "one two", "One  two"]
    rnd.shuffle(texts)
    prints = [plain_fingerprint(t) for t in texts]
    want = plain_groups(prints)
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))
    assert len(set(want)) < len(set(prints)) < len(texts)
    assert sorted(r.doc_id for r in got if r.first) == sorted(set(want))


def test_crowded_fingerprints_link_as_all_pairs_do(spark):
    rnd = random.Random(8)
    centre = rnd.getrandbits(64)
    some = {centre}
    while len(some) < 700:
        some.add(centre ^ sum(1 << b for b in rnd.sample(range(24), rnd.randint(1, 5))))
    some = sorted(some | {rnd.getrandbits(64) for _ in range(50)})
    for most in (1, 2):
        links = simhash._links(spark.createDataFrame([(simhash._signed(x),) for x in some], "fingerprint long"), most)
        pairs = {(r.src % 2**64, r.dst % 2**64) for r in links.collect()}
        assert all((a ^ b).bit_count() <= most for a, b in pairs)
        label = {x: x for x in some}
        while True:
            step = [(a, b) for a, b in pairs if label[a] != label[b]]
            if not step:
                break
            for a, b in step:
                label[a] = label[b] = min(label[a], label[b])
        want = plain_groups(some, most)
        assert len(set(zip((label[x] for x in some), want))) == len(set(want)) == len(set(label.values()))


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d", 5), (1, "a b c d", 5), (None, "a b c d", 6), (2, "e f g h", 7), (None, None, 8), (None, None, 8), (3, "A b c d", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int")
    assert sorted(map(str, one_of_each_group(docs).collect())) == sorted(map(str, docs.where("doc_id < 3").distinct().union(
        docs.where("text is null").distinct()).collect()))
    assert one_of_each_group(docs.limit(0)).count() == 0
    assert near_duplicate_groups(docs.where(F.col("text").isNull())).select("component_id").distinct().collect()[0][0] is None
