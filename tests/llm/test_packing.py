import random
import zlib
from collections import defaultdict

import numpy as np

from readsmith.llm import packing
from readsmith.llm.encoding import tokenizer_file


def check(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_every_token_is_placed_once(spark):
    from tokenizers import Tokenizer

    content = tokenizer_file(None, "byte_bpe_50k.json")
    library, rnd = Tokenizer.from_str(content), random.Random(2)
    texts = ["word " * rnd.randint(0, 300) for _ in range(200)] + [None, "", "x " * 31]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, texts[3], 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(4)
    got = packing.placed_pieces(packing.pack_documents(documents, content, capacity=64)).collect()
    by_doc = defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = {(r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i]}
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        assert pieces == {(k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert len(by_doc[3]) == 2 * len({r.piece for r in by_doc[3]}) and len(by_doc[None]) == 1
    assert check(got, 64) <= 1.02 * sum(r.length for r in got) / 64 + 1


def test_sequences_hold_the_token_ids(spark):
    from tokenizers import Tokenizer

    content = tokenizer_file(None, "byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    texts = [f"Text {i} " + "of some more words " * (i % 40) for i in range(120)] + ["", None]
    sequences = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), content, capacity=50).collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    found = defaultdict(dict)
    for s in sequences:
        assert 0 < len(s.token_ids) <= 50 and s.pieces[0].offset == 0
        for p, end in zip(s.pieces, [*(p.offset for p in s.pieces[1:]), len(s.token_ids)]):
            found[p.doc_id][p.start] = s.token_ids[p.offset:end]
    for i, text in enumerate(texts):
        assert [x for _, ids in sorted(found[i].items()) for x in ids] == [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_blocks_and_odd_lengths(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 200)
    rnd = random.Random(4)
    lengths = [rnd.choice([1, 7, 500, 900, 1025, 2047, rnd.randint(1, 2047)]) for _ in range(1500)]
    items = spark.createDataFrame(list(enumerate(lengths)), "key long, length int")
    got = {r.key: r for r in packing.pack_pieces(items, 2048).collect()}
    used = defaultdict(int)
    for key, r in got.items():
        used[r.bin] += lengths[key]
    assert len(got) == 1500 and max(used.values()) <= 2048
    plain = packing.best_fit(lengths, list(range(1500)), [], 2048)
    assert len(used) <= 1.03 * len(plain)
    assert packing.pack_pieces(items.limit(0), 2048).count() == 0


def bins_used(spark, lengths, capacity):
    items = spark.createDataFrame(list(enumerate(lengths)), "key long, length int")
    used = defaultdict(int)
    for r in packing.pack_pieces(items, capacity).collect():
        used[r.bin] += lengths[r.key]
    assert sum(used.values()) == sum(lengths) and max(used.values()) <= capacity
    return len(used)


def test_equal_pieces_in_many_blocks_waste_no_bin(spark):
    assert bins_used(spark, [9] * 20_000, 2048) == -(-20_000 // (2048 // 9))
    assert bins_used(spark, [1] * 9_000, 2048) == 5
    assert bins_used(spark, [3] * 10_000, 100_000) == 1  # all blocks together fill a part of one bin


def fewest_bins(lengths, capacity):
    """The optimum by dynamic programming over subsets: fewest bins, then least use of the last one."""
    best = [(0, capacity)] + [None] * ((1 << len(lengths)) - 1)
    for subset in range(1, 1 << len(lengths)):
        ways = []
        for i, n in enumerate(lengths):
            if subset >> i & 1:
                bins, used = best[subset ^ 1 << i]
                ways.append((bins, used + n) if used + n <= capacity else (bins + 1, n))
        best[subset] = min(ways)
    return best[-1][0]


def test_small_cases_reach_the_optimum():
    rng = random.Random(11)
    for _ in range(40):
        lengths = [rng.randint(10, 70) for _ in range(rng.randint(1, 11))]
        assert len(packing.evolve(lengths, [], 100, rng)) == fewest_bins(lengths, 100)


def test_crossover_keeps_every_item():
    rng = random.Random(7)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    a = packing.best_fit(lengths, list(range(300)), [], 100)
    b = packing.best_fit(lengths, list(range(300)), [(100 - lengths[5], [5])][:0], 100)
    child = packing.crossover(lengths, a, b, 100, rng)
    assert sorted(i for _, items in child for i in items) == list(range(300))
    assert all(free == 100 - sum(lengths[i] for i in items) >= 0 for free, items in child)
