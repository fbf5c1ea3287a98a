"""Reference, alignment, pairing, clustering and SAM queries against brute-force versions."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from readsmith.plans import queries as q
from tests import brute as B
from tests.helpers import assert_same


def folder_of(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return folder_of(request.param)


def reads_table(folder):
    recs = B.valid(folder)
    chosen = B.latest(folder)
    runs = {int(r.run_id): r for r in B.load(folder, "seq_runs").itertuples(index=False)}
    out = []
    for r in recs:
        f = chosen.get(r["file_id"])
        if f is None:
            continue
        run = runs.get(int(f.run_id))
        out.append(dict(r, path=f.path, run_id=int(f.run_id), run_name=run.run_name if run is not None else None,
                        mate=B._val(f.mate), qual_offset=B._val(run.qual_offset) if run is not None else None))
    return out


def test_reads_ingest_and_summaries(spark, folder):
    rows = reads_table(folder)
    assert_same(q.reads_ingest(spark, folder), rows,
                ["path", "read_idx", "file_id", "run_id", "run_name", "mate", "name1", "seq", "name2", "phred",
                 "qual_offset"])
    groups = defaultdict(list)
    for r in rows:
        if r["seq"]:
            groups[(r["run_id"], r["mate"], r["seq"].upper())].append(r)
    dedup = [dict(run_id=k[0], mate=k[1], path=min(v, key=lambda x: (x["path"], x["read_idx"]))["path"],
                  read_idx=min(v, key=lambda x: (x["path"], x["read_idx"]))["read_idx"], copies=len(v))
             for k, v in groups.items()]
    assert_same(q.dedup_reads(spark, folder), dedup)
    levels = Counter()
    for k, v in groups.items():
        levels[(k[0], k[1], len(v))] += 1
    assert_same(q.duplication_levels(spark, folder),
                [dict(run_id=a, mate=b, copies=c, sequences=n, reads=n * c) for (a, b, c), n in levels.items()])
    runs = B.load(folder, "seq_runs")
    key = {int(r.run_id): B.sample_key(B._val(r.sample_name)) for r in runs.itertuples(index=False)}
    per = defaultdict(lambda: [set(), set(), 0, 0])
    for r in rows:
        d = per[key[r["run_id"]]]
        d[0].add(r["run_id"]); d[1].add(r["path"]); d[2] += 1; d[3] += len(r["seq"])
    assert_same(q.reads_per_sample(spark, folder),
                [dict(sample=s, runs=len(a), files=len(b), reads=c, bases=d) for s, (a, b, c, d) in per.items()])


def test_run_summary(spark, folder):
    parsed = B.parse(folder)
    chosen = B.latest(folder)
    runs = B.load(folder, "seq_runs")
    per = {int(r.run_id): dict(run_id=int(r.run_id), run_name=r.run_name, files=set(), records=0, valid=0, bases=0,
                               kept_standard=0, short_after_trim=0) for r in runs.itertuples(index=False)}
    for fid, f in chosen.items():
        if int(f.run_id) in per:
            per[int(f.run_id)]["files"].add(f.path)
    for r in parsed:
        f = chosen.get(r["file_id"])
        if f is None or int(f.run_id) not in per:
            continue
        d = per[int(f.run_id)]
        d["records"] += 1
        if r["valid"]:
            k = B.std_prefix(r["phred"])
            d["valid"] += 1; d["bases"] += len(r["seq"]); d["kept_standard"] += k; d["short_after_trim"] += int(k < 36)
    for d in per.values():
        d["files"] = len(d["files"])
    assert_same(q.run_summary(spark, folder), list(per.values()))


def mates(folder):
    recs = B.valid(folder)
    chosen = B.latest(folder)
    first = {}
    for r in sorted(recs, key=lambda r: r["read_idx"]):
        f = chosen.get(r["file_id"])
        if f is None or B._val(f.mate) not in (1, 2):
            continue
        k = (r["file_id"], B.pair_id(r["name1"]))
        if k not in first:
            first[k] = dict(r, run_id=int(f.run_id), lane=int(f.lane), mate=int(f.mate), pair_id=k[1])
    return list(first.values())


def test_pairs(spark, folder):
    m = mates(folder)
    by = defaultdict(dict)
    for r in m:
        by[(r["run_id"], r["lane"], r["pair_id"])][r["mate"]] = r
    inter, orph, sync = [], [], []
    for k, d in by.items():
        if 1 in d and 2 in d:
            a, b = d[1], d[2]
            inter.append(dict(run_id=k[0], lane=k[1], pair_id=k[2],
                              value="\n".join([a["name1"], a["seq"], a["name2"], a["phred"],
                                               b["name1"], b["seq"], b["name2"], b["phred"]])))
            l1, l2 = B.std_prefix(a["phred"]), B.std_prefix(b["phred"])
            st = "both" if l1 >= 36 and l2 >= 36 else "mate1_only" if l1 >= 36 else "mate2_only" if l2 >= 36 else "dropped"
            sync.append(dict(run_id=k[0], lane=k[1], pair_id=k[2], len1=l1, len2=l2, status=st))
        else:
            for r in d.values():
                orph.append(dict(run_id=k[0], lane=k[1], mate=r["mate"], pair_id=k[2], file_id=r["file_id"],
                                 read_idx=r["read_idx"]))
    assert_same(q.fastq_interleave(spark, folder), inter)
    assert_same(q.pair_orphans(spark, folder), orph)
    assert_same(q.trim_pairs_sync(spark, folder), sync)


def test_reference(spark, folder):
    cs = B.contigs(folder)
    assert_same(q.reference_contigs(spark, folder), cs)
    gcw = []
    for c in cs:
        g = c["bases"]
        for b in range(0, math.ceil(len(g) / 1000)):
            w = g[b * 1000:(b + 1) * 1000]
            acgt = sum(w.count(x) for x in "ACGT")
            gc = w.count("G") + w.count("C")
            gcw.append(dict(contig=c["contig"], bin=b, acgt=acgt, gc=gc, gc_share=gc / acgt if acgt else None))
    assert_same(q.reference_gc_windows(spark, folder), gcw)
    km = Counter()
    for c in cs:
        g = c["bases"]
        for i in range(len(g) - 23):
            w = g[i:i + 24]
            if set(w) <= set("ACGT"):
                km[min(w, B.revcomp(w))] += 1
    assert_same(q.reference_kmer_index(spark, folder), [dict(kmer=k, occurrences=v) for k, v in km.items() if v >= 2])


def np_align(reads, cs, m=2):
    out = []
    gen = []
    for c in cs:
        g = np.frombuffer(c["bases"].encode(), dtype=np.uint8)
        gen.append((c["contig"], g, np.isin(g, np.frombuffer(b"ACGT", dtype=np.uint8))))
    for key, seq in reads:
        s = seq.upper()
        L = len(s)
        for strand, t in (("+", s), ("-", B.revcomp(s))):
            a = np.frombuffer(t.encode(), dtype=np.uint8)
            for name, g, ok in gen:
                if len(g) < L:
                    continue
                win = np.lib.stride_tricks.sliding_window_view(g, L)
                okw = np.lib.stride_tricks.sliding_window_view(ok, L)
                mm = ((win != a[None, :]) | ~okw).sum(axis=1)
                for p in np.flatnonzero(mm <= m):
                    out.append(dict(**key, contig=name, pos=int(p) + 1, strand=strand, mismatches=int(mm[p])))
    return out


@pytest.fixture(scope="module")
def small():
    return folder_of("sf0.001")


def test_alignment(spark, small):
    recs = B.valid(small)
    cs = B.contigs(small)
    long_reads = [(dict(file_id=r["file_id"], read_idx=r["read_idx"]), r["seq"]) for r in recs if len(r["seq"]) >= 72]
    hits = np_align(long_reads, cs)
    assert_same(q.align_reads(spark, small), hits)
    by = defaultdict(list)
    for h in hits:
        by[(h["file_id"], h["read_idx"])].append(h)
    best = []
    for v in by.values():
        lo = min(h["mismatches"] for h in v)
        b = [h for h in v if h["mismatches"] == lo]
        best += [dict(h, n_best=len(b)) for h in b]
    assert_same(q.align_best_hits(spark, small), best)
    uniq = [{k: v for k, v in h.items() if k != "n_best"} for h in best if h["n_best"] == 1]
    assert_same(q.align_unique_mappers(spark, small), uniq)
    assert_same(q.align_too_short(spark, small),
                [dict(file_id=r["file_id"], read_idx=r["read_idx"], length=len(r["seq"])) for r in recs if len(r["seq"]) < 72])
    lens = {(r["file_id"], r["read_idx"]): len(r["seq"]) for r in recs}
    cov = []
    for c in cs:
        n = len(c["bases"])
        for b in range(math.ceil(n / 1000)):
            lo, hi = b * 1000 + 1, min((b + 1) * 1000, n)
            bases = sum(max(0, min(hi, u["pos"] + lens[(u["file_id"], u["read_idx"])] - 1) - max(lo, u["pos"]) + 1)
                        for u in uniq if u["contig"] == c["contig"])
            cov.append(dict(contig=c["contig"], bin=b, bases=bases, depth=bases / (hi - lo + 1)))
    assert_same(q.coverage_from_hits(spark, small), cov)


def test_align_pairs(spark, small):
    m = mates(small)
    by = defaultdict(dict)
    for r in m:
        by[(r["run_id"], r["lane"], r["pair_id"])][r["mate"]] = r
    reads = []
    for k, d in by.items():
        if 1 in d and 2 in d:
            for mate in (1, 2):
                if len(d[mate]["seq"]) >= 24:
                    reads.append((dict(pair_id=k[2], mate=mate), d[mate]["seq"]))
    assert_same(q.align_pairs(spark, small), np_align(reads, B.contigs(small)))


def test_sam_queries(spark, folder):
    recs = B.sam_records(folder)
    flags = defaultdict(Counter)
    for r in recs:
        f = r["flag"]
        c = flags[r["sam_id"]]
        c["total"] += 1; c["secondary"] += bool(f & 256); c["supplementary"] += bool(f & 2048)
        c["duplicates"] += bool(f & 1024)
        if not f & 256 and not f & 2048:
            c["mapped"] += not f & 4; c["paired"] += bool(f & 1)
            c["proper_pairs"] += bool(f & 1 and f & 2 and not f & 4)
            c["singletons"] += bool(f & 1 and not f & 4 and f & 8)
            c["read1"] += bool(f & 64); c["read2"] += bool(f & 128)
    names = ["total", "secondary", "supplementary", "duplicates", "mapped", "paired", "proper_pairs", "singletons",
             "read1", "read2"]
    assert_same(q.sam_flag_stats(spark, folder), [dict(sam_id=s, **{n: c[n] for n in names}) for s, c in flags.items()])

    def ti(v):
        try:
            return int(v) if v is not None and v.strip() == v else None
        except ValueError:
            return None

    assert_same(q.sam_tags_wide(spark, folder), [dict(sam_id=r["sam_id"], line_no=r["line_no"], nm=ti(r["tags"].get("NM")),
                                                      as_score=ti(r["tags"].get("AS")), xs=ti(r["tags"].get("XS")),
                                                      rg=r["tags"].get("RG"), xa=r["tags"].get("XA"),
                                                      comment=r["tags"].get("CO")) for r in recs])
    prim = [r for r in recs if not r["flag"] & (4 | 256 | 1024 | 2048) and r["rname"] != "*" and r["mapq"] >= 20]
    assert_same(q.sam_primary_filter(spark, folder), prim,
                ["sam_id", "line_no", "qname", "flag", "rname", "pos", "mapq", "cigar"])
    fq = []
    for r in recs:
        f = r["flag"]
        if f & 256 or f & 2048 or r["seq"] == "*":
            continue
        s, qq = r["seq"], r["qual"]
        if f & 16:
            s = s.translate(str.maketrans("ACGT", "TGCA"))[::-1]
            qq = qq[::-1]
        if r["qual"] == "*":
            qq = "!" * len(s)
        mate = 1 if f & 64 else 2 if f & 128 else None
        fq.append(dict(sam_id=r["sam_id"], line_no=r["line_no"], mate=mate,
                       name1="@" + r["qname"] + (f"/{mate}" if mate else ""), seq=s, name2="+", phred=qq))
    assert_same(q.sam_to_fastq(spark, folder), fq)
    import re
    depth = Counter()
    mis = defaultdict(lambda: [0, 0, 0])
    for r in prim:
        pos = r["pos"]
        ops = re.findall(r"(\d+)([MIDNSHP=X])", r["cigar"])
        for n, op in ops:
            n = int(n)
            if op in "M=XD":
                for x in range(pos, pos + n):
                    depth[(r["rname"], (x - 1) // 1000)] += 1
            if op in "M=XDN":
                pos += n
        nm = ti(r["tags"].get("NM"))
        if nm is not None:
            d = mis[r["rname"]]
            d[0] += 1; d[1] += sum(int(n) for n, op in ops if op in "M=X"); d[2] += nm
    assert_same(q.sam_coverage_depth(spark, folder), [dict(rname=a, bin=b, bases=v) for (a, b), v in depth.items() if v > 0])
    assert_same(q.sam_mismatch_rate_by_contig(spark, folder),
                [dict(rname=k, records=a, aligned_bases=b, edits=c, rate=c / b if b else None) for k, (a, b, c) in mis.items()])
    ins = Counter()
    for r in recs:
        f = r["flag"]
        if f & 1 and f & 2 and f & 64 and not f & (4 | 8 | 256 | 1024 | 2048) and r["tlen"] != 0:
            ins[(r["sam_id"], abs(r["tlen"]))] += 1
    assert_same(q.sam_insert_size_histogram(spark, folder), [dict(sam_id=a, insert_size=b, pairs=v) for (a, b), v in ins.items()])
    groups = defaultdict(list)
    for r in recs:
        if not r["flag"] & (256 | 2048):
            groups[(r["sam_id"], r["qname"])].append(r)
    pc = []
    for (s, qn), v in groups.items():
        a = [r for r in v if r["flag"] & 64]
        b = [r for r in v if r["flag"] & 128]
        z = [r for r in v if not r["flag"] & 192]
        if not a and not b:
            p = "single_end"
        elif not a or not b:
            p = "missing_mate"
        elif len(a) > 1 or len(b) > 1 or z:
            p = "extra_records"
        else:
            x, y = a[0], b[0]

            def names(u, w):
                rn = u["rname"] if u["rnext"] == "=" else u["rnext"]
                return rn == w["rname"] and u["pnext"] == w["pos"]

            p = None if names(x, y) and names(y, x) else "mate_fields"
        if p:
            pc.append(dict(sam_id=s, qname=qn, n1=len(a), n2=len(b), n0=len(z), problem=p))
    assert_same(q.sam_pair_consistency(spark, folder), pc)


def test_near_duplicate_clusters(spark, folder):
    recs = [r for r in B.valid(folder) if r["seq"]]
    by_file = defaultdict(list)
    for r in recs:
        by_file[r["file_id"]].append(r)
    exp = []
    for f, rs in by_file.items():
        parent = {r["read_idx"]: r["read_idx"] for r in rs}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        by_len = defaultdict(list)
        for r in rs:
            by_len[len(r["seq"])].append(r)
        for L, group in by_len.items():
            arr = np.array([np.frombuffer(r["seq"].upper().encode(), dtype=np.uint8) for r in group])
            ncode = ord("N")
            for i in range(len(group)):
                d = ((arr[i + 1:] != arr[i][None, :]) | (arr[i][None, :] == ncode)).sum(axis=1)
                for j in np.flatnonzero(d <= 1):
                    a, b = find(group[i]["read_idx"]), find(group[i + 1 + j]["read_idx"])
                    if a != b:
                        parent[max(a, b)] = min(a, b)
        comp = defaultdict(list)
        for r in rs:
            comp[find(r["read_idx"])].append(r["read_idx"])
        for root, members in comp.items():
            for m_ in members:
                exp.append(dict(file_id=f, read_idx=m_, cluster_id=min(members), cluster_size=len(members)))
    assert_same(q.near_duplicate_clusters(spark, folder), exp)
