"""Screening against a genome, on table data with every window looked up in turn."""

import os

from readsmith.plans import file_jobs
from readsmith.plans.inputs import Inputs
from tests import brute as B
from tests.helpers import assert_same


def test_reads_and_their_mates_part_from_the_genome(spark, tmp_path):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    known = set()
    for bases in (c["bases"] for c in B.contigs(small)):
        for s in (bases, B.revcomp(bases)):
            known |= {s[i:i + 31] for i in range(len(s) - 30)}
    known = {w for w in known if set(w) <= set("ACGT")}
    kept, reads, together = B.latest(small), [], {}
    for r in B.valid(small):
        if r["file_id"] in kept:
            f, s = kept[r["file_id"]], r["seq"].upper()
            key = (int(f.run_id), int(f.lane), B.pair_id(r["name1"])) if f.mate in (1, 2) else (f.path, r["read_idx"])
            n = sum(s[i:i + 31] in known for i in range(len(s) - 30))
            reads.append((f.path, r, n, key))
            together[key] = together.get(key, False) or n > 0
    t = Inputs(spark, small)
    got = file_jobs.screen_reads(t.records, t.files, t.fasta, str(tmp_path / "out"))
    assert_same(got, [dict(path=p, read_idx=r["read_idx"], matches=n, from_genome=together[key]) for p, r, n, key in reads])
    assert len(set(together.values())) == 2

    written = []
    for part in ("true", "false"):
        text = {m: "".join(p.read_text() for p in sorted((tmp_path / "out/fastq" / f"from_genome={part}" / f"mate={m}").glob("part-*"))).split("\n")[:-1] for m in (0, 1, 2)}
        assert [B.pair_id(x) for x in text[1][::4]] == [B.pair_id(x) for x in text[2][::4]]
        written += [(part, *lines[i:i + 4]) for lines in text.values() for i in range(0, len(lines), 4)]
    assert sorted(written) == sorted((str(together[key]).lower(), r["name1"], r["seq"], r["name2"], r["phred"]) for _, r, _, key in reads)
