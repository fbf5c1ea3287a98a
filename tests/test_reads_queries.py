"""Read-level queries compared with plain-Python versions written from their definitions."""

import math
from collections import Counter, defaultdict

import pytest

from readsmith.plans import queries as q
from tests import brute as B
from tests.helpers import assert_same

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def recs(folder):
    return B.valid(folder)


def test_fastq_parse(spark, folder):
    assert_same(q.fastq_parse(spark, folder), B.parse(folder))


def test_trim_custom_scores(spark, folder, recs):
    exp = [dict(r, trailing=B.compat_trailing(r["seq"], r["phred"], "#+4"),
                leading=B.compat_leading(r["seq"], r["phred"], "#+4")) for r in recs]
    assert_same(q.trim_custom_scores(spark, folder), exp)


def test_trim_leading_and_compare_standard(spark, folder, recs):
    exp = []
    cmp = []
    for r in recs:
        k = B.std_suffix(r["phred"])
        s, p = r["seq"], r["phred"]
        exp.append(dict(r, seq=s[len(s) - k:] if k else "", phred=p[len(p) - k:] if k else ""))
        t = B.std_prefix(p)
        cmp.append(dict(file_id=r["file_id"], read_idx=r["read_idx"], original=s,
                        leadingTrim=s[len(s) - k:] if k else "", trailingTrim=s[:t], leading_kept=k, trailing_kept=t))
    assert_same(q.trim_leading_standard(spark, folder), exp)
    assert_same(q.trim_compare_standard(spark, folder), cmp)


def test_trim_reads_custom_standard(spark, folder, recs):
    bad = "!\"#$%&'()*+"
    exp = [dict(r, seq=r["seq"][:B.std_prefix(r["phred"], bad)], phred=r["phred"][:B.std_prefix(r["phred"], bad)])
           for r in recs]
    assert_same(q.trim_reads_custom_standard(spark, folder), exp)


def test_trim_summary_and_lengths(spark, folder, recs):
    per = defaultdict(lambda: dict(reads=0, bases_in=0, kept_compat=0, kept_standard=0, emptied_standard=0,
                                   touched_standard=0))
    lens = Counter()
    for r in recs:
        d = per[r["file_id"]]
        n, k = len(r["seq"]), B.std_prefix(r["phred"])
        d["reads"] += 1
        d["bases_in"] += n
        d["kept_compat"] += len(B.compat_trailing(r["seq"], r["phred"]))
        d["kept_standard"] += k
        d["emptied_standard"] += int(k == 0 and n > 0)
        d["touched_standard"] += int(k < n)
        lens[(r["file_id"], k)] += 1
    assert_same(q.trim_summary_per_file(spark, folder), [dict(file_id=f, **d) for f, d in per.items()])
    assert_same(q.trimmed_length_distribution(spark, folder),
                [dict(file_id=f, length=k, reads=v) for (f, k), v in lens.items()])


def test_bad_score_census(spark, folder, recs):
    out = {}
    for r in recs:
        for ch in B.BAD:
            d = out.setdefault((r["file_id"], ch), dict(file_id=r["file_id"], ch=ch, occurrences=0, reads=0, at_start=0))
            d["occurrences"] += r["phred"].count(ch)
            d["reads"] += int(ch in r["phred"])
            d["at_start"] += int(r["phred"].startswith(ch))
    assert_same(q.bad_score_census(spark, folder), list(out.values()))


def test_min_length_and_crop(spark, folder, recs):
    exp = []
    for r in recs:
        k = B.std_prefix(r["phred"])
        if k >= 36:
            exp.append(dict(r, seq=r["seq"][:k], phred=r["phred"][:k], length=k))
    assert_same(q.min_length_filter(spark, folder), exp)
    assert_same(q.crop_reads(spark, folder), [dict(r, seq=r["seq"][10:60], phred=r["phred"][10:60]) for r in recs])


def test_compat_hazards_and_validate(spark, folder):
    parsed = B.parse(folder)
    lines = B.load(folder, "fastq_lines")
    distinct = lines.drop_duplicates(["file_id", "line_no"])
    files = B.unique_files(folder)
    haz, val = {}, {}
    for fid, g in lines.groupby("file_id"):
        fid = int(fid)
        d = distinct[distinct.file_id == fid]
        haz[fid] = dict(file_id=fid, at_quality=0, plus_quality=0, empty=0, bad_first=0,
                        crlf_lines=int(d.line.str.endswith("\r").sum()))
        val[fid] = dict(file_id=fid, lines=len(d), duplicate_rows=len(g) - len(d), crlf=bool(g.line.str.endswith("\r").any()),
                        records=0, valid_records=0, short_record=0, bad_header=0, bad_separator=0, length_mismatch=0,
                        empty_reads=0, known=fid in files)
    for r in parsed:
        v = val[r["file_id"]]
        v["records"] += 1
        if r["valid"]:
            v["valid_records"] += 1
            v["empty_reads"] += int(r["seq"] == "")
            h = haz[r["file_id"]]
            h["at_quality"] += int(r["phred"].startswith("@"))
            h["plus_quality"] += int(r["phred"].startswith("+"))
            h["empty"] += int(r["seq"] == "")
            h["bad_first"] += int(r["phred"][:1] in B.BAD and r["phred"] != "")
        else:
            v[r["reason"]] += 1
    assert_same(q.compat_scan_hazards(spark, folder), list(haz.values()))
    assert_same(q.fastq_validate(spark, folder), list(val.values()))


def test_delivery_resolution(spark, folder):
    files = B.unique_files(folder)
    lines = B.load(folder, "fastq_lines")
    nlines = lines.drop_duplicates(["file_id", "line_no"]).groupby("file_id").size().to_dict()
    chosen = B.latest(folder)
    by_path = defaultdict(list)
    for fid, r in files.items():
        by_path[r.path].append(fid)
    exp = []
    for fid, r in chosen.items():
        others = sorted(x for x in by_path[r.path] if x != fid)
        exp.append(dict(path=r.path, run_id=r.run_id, deliveries=len(by_path[r.path]), chosen_file_id=fid,
                        chosen_arrived_at=B._val(r.arrived_at), superseded=others, chosen_lines=nlines.get(fid, 0)))
    assert_same(q.delivery_resolution(spark, folder), exp)


def test_offsets_and_phred33(spark, folder, recs):
    offs = B.offsets(folder, recs)
    exp = []
    for r in recs:
        o = offs[r["file_id"]]
        p = "".join(chr(max(ord(c) - 31, 33)) for c in r["phred"]) if o == 64 else r["phred"]
        exp.append(dict(file_id=r["file_id"], read_idx=r["read_idx"], offset=o, seq=r["seq"], phred=p))
    assert_same(q.phred64_to_phred33(spark, folder), exp)


def _q(r, o):
    return [ord(c) - o for c in r["phred"]]


def test_quality_trims(spark, folder, recs):
    offs = B.offsets(folder, recs)
    end, win, avg = [], [], []
    for r in recs:
        qs = _q(r, offs[r["file_id"]])
        a = 0
        while a < len(qs) and qs[a] < 3:
            a += 1
        b = len(qs)
        while b > a and qs[b - 1] < 3:
            b -= 1
        end.append(dict(file_id=r["file_id"], read_idx=r["read_idx"], seq=r["seq"][a:b], phred=r["phred"][a:b]))
        n = len(qs)
        if n == 0:
            k = 0
        elif n < 4:
            k = n if sum(qs) >= 15 * n else 0
        else:
            k = n
            for i in range(0, n - 3):
                if sum(qs[i:i + 4]) < 60:
                    k = i
                    break
        win.append(dict(file_id=r["file_id"], read_idx=r["read_idx"], seq=r["seq"][:k], phred=r["phred"][:k]))
        if n and sum(qs) / n >= 20:
            avg.append(dict(file_id=r["file_id"], read_idx=r["read_idx"], mean_q=sum(qs) / n))
    assert_same(q.quality_end_trim(spark, folder), end)
    assert_same(q.sliding_window_trim(spark, folder), win)
    assert_same(q.avg_quality_filter(spark, folder), avg)


def test_position_reports(spark, folder, recs):
    offs = B.offsets(folder, recs)
    pos = defaultdict(list)
    comp = defaultdict(Counter)
    hist = Counter()
    gc = Counter()
    for r in recs:
        for i, v in enumerate(_q(r, offs[r["file_id"]])):
            pos[(r["file_id"], i)].append(v)
            hist[(r["file_id"], v)] += 1
        for i, ch in enumerate(r["seq"].upper()):
            comp[(r["file_id"], i)][ch if ch in "ACGTN" else "other"] += 1
        s = r["seq"].upper()
        acgt = sum(s.count(c) for c in "ACGT")
        if acgt:
            gc[(r["file_id"], math.floor(100 * (s.count("G") + s.count("C")) / acgt))] += 1
    assert_same(q.per_position_quality(spark, folder),
                [dict(file_id=f, position=p, bases=len(v), mean_q=sum(v) / len(v), min_q=min(v), max_q=max(v))
                 for (f, p), v in pos.items()])
    assert_same(q.base_composition_by_position(spark, folder),
                [dict(file_id=f, position=p, a=c["A"], c=c["C"], g=c["G"], t=c["T"], n=c["N"], other=c["other"])
                 for (f, p), c in comp.items()])
    assert_same(q.quality_score_histogram(spark, folder),
                [dict(file_id=f, q=v, bases=n) for (f, v), n in hist.items()])
    assert_same(q.gc_content_per_file(spark, folder),
                [dict(file_id=f, gc_percent=v, reads=n) for (f, v), n in gc.items()])
    quart = []
    for (f, p), v in pos.items():
        v = sorted(v)
        pick = {k: v[max(1, math.ceil(len(v) * x)) - 1] for k, x in
                [("q10", .1), ("q25", .25), ("q50", .5), ("q75", .75), ("q90", .9)]}
        quart.append(dict(file_id=f, position=p, **pick))
    assert_same(q.approx_quality_quantiles_by_position(spark, folder), quart)


def test_overrepresented_and_kmers(spark, folder, recs):
    per = defaultdict(Counter)
    for r in recs:
        if r["seq"]:
            per[r["file_id"]][r["seq"].upper()] += 1
    exp = []
    for f, c in per.items():
        n = sum(c.values())
        exp += [dict(file_id=f, seq=s, count=k, share=k / n) for s, k in c.items() if k >= 2 and k / n >= 0.001]
    assert_same(q.overrepresented_sequences(spark, folder), exp)
    km = Counter()
    for r in recs:
        s = r["seq"].upper()
        for i in range(len(s) - 20):
            w = s[i:i + 21]
            if set(w) <= set("ACGT"):
                km[min(w, B.revcomp(w))] += 1
    assert_same(q.kmer_counts(spark, folder), [dict(kmer=k, occurrences=v) for k, v in km.items() if v >= 5])
    top = q.approx_kmer_heavy_hitters(spark, folder).toPandas()
    counts = sorted(km.values(), reverse=True)
    c20 = counts[19]
    assert len(top) == 20
    assert all(km[k] >= 0.98 * c20 and abs(e - km[k]) <= 0.01 * km[k] for k, e in zip(top.kmer, top.est_count))
    assert {k for k, v in km.items() if v > 1.02 * c20} <= set(top.kmer)


def test_header_fields(spark, folder, recs):
    import re
    f1 = re.compile(r"^([^: ]+):([^: ]+):([^: ]+):(\d+):(\d+):(\d+):(\d+) (\d+):([YN]):(\d+):([^: ]*)$")
    f2 = re.compile(r"^([^: ]+)_([^_: ]+):(\d+):(\d+):(\d+):(\d+)#([^/ ]*)/(\d+)$")
    exp = []
    for r in recs:
        h = r["name1"][1:]
        d = dict(file_id=r["file_id"], read_idx=r["read_idx"], instrument=None, run_no=None, flowcell=None, lane=None,
                 tile=None, x=None, y=None, mate=None, filtered=None, index=None)
        m = f1.match(h)
        if m:
            g = m.groups()
            d.update(instrument=g[0], run_no=g[1], flowcell=g[2], lane=int(g[3]), tile=int(g[4]), x=int(g[5]),
                     y=int(g[6]), mate=int(g[7]), filtered=g[8] == "Y", index=g[10])
        else:
            m = f2.match(h)
            if m:
                g = m.groups()
                d.update(instrument=g[0], run_no=g[1], lane=int(g[2]), tile=int(g[3]), x=int(g[4]), y=int(g[5]),
                         index=g[6], mate=int(g[7]))
        exp.append(d)
    assert_same(q.header_fields_parse(spark, folder), exp)


def test_original_operator_keys(spark, folder, recs):
    assert_same(q.trim_trailing(spark, folder),
                [dict(r, trailing=B.compat_trailing(r["seq"], r["phred"])) for r in recs],
                ["file_id", "read_idx", "seq", "trailing"])
    assert_same(q.trim_leading(spark, folder),
                [dict(r, leading=B.compat_leading(r["seq"], r["phred"])) for r in recs],
                ["file_id", "read_idx", "seq", "leading"])
    assert_same(q.trim_reads(spark, folder), [dict(r, seq=B.compat_trailing(r["seq"], r["phred"])) for r in recs],
                ["file_id", "read_idx", "name1", "seq", "name2", "phred"])
    assert_same(q.trim_compare(spark, folder),
                [dict(file_id=r["file_id"], read_idx=r["read_idx"], original=r["seq"],
                      leadingTrim=B.compat_leading(r["seq"], r["phred"]),
                      trailingTrim=B.compat_trailing(r["seq"], r["phred"])) for r in recs])
    cols = ["file_id", "read_idx", "name1", "seq", "name2", "phred"]
    assert_same(q.reads_table(spark, folder), recs, cols)
    assert_same(q.reads_snapshot(spark, folder), recs, cols)
    values = ["\n".join([r["name1"], r["seq"], r["name2"], r["phred"]]) for r in recs]
    assert_same(q.fastq_format(spark, folder), [dict(value=v) for v in values])
    lines = [dict(value=x) for v in values for x in v.split("\n")]
    assert_same(q.fastq_write(spark, folder), lines)
