"""K-mers as numbers, against windows cut from the text."""

import random

import pyarrow as pa
import pytest

from readsmith.functions import kmer_codes
from tests import brute as B


@pytest.mark.parametrize("k", [1, 2, 5, 16, 21, 31])
@pytest.mark.parametrize("size", [50, 1 << 16])
def test_equal_the_windows_of_the_text(k, size, monkeypatch):
    monkeypatch.setattr(kmer_codes, "_SLICE", size)
    rnd = random.Random(k)
    reads = [None, "", "ACG", "ééé" + "ACGT" * 12] + ["".join(rnd.choice("ACGT" * 9 + "acgtN") for _ in range(rnd.randrange(90))) for _ in range(60)]
    text = lambda code: "".join("ACGT"[int(code) >> 2 * i & 3] for i in reversed(range(k)))
    found = kmer_codes.canonical_codes(pa.array(["cut off", *reads])[1:], k)
    got = sorted((int(r), int(s), text(c)) for part in found for c, r, s in zip(*part, strict=True))
    windows = [(i, j, r[j:j + k].upper()) for i, r in enumerate(reads) if r for j in range(len(r) - k + 1)]
    assert got == sorted((i, j, min(w, B.revcomp(w))) for i, j, w in windows if set(w) <= set("ACGT"))
