"""More queries, jobs and streams against plain-Python versions written from their definitions."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from readsmith.plans import queries as q
from tests import brute as B
from tests.helpers import assert_same, rows_of
from tests.test_genome_sam_queries import mates, np_align, reads_table


def folder_of(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return folder_of(request.param)


def adapters_by_file(folder):
    files = B.unique_files(folder)
    runs = {int(r.run_id): r for r in B.load(folder, "seq_runs").itertuples(index=False)}
    ads = {int(a.adapter_id): a for a in B.load(folder, "adapters").itertuples(index=False)}
    out = {}
    for fid, f in files.items():
        run = runs.get(int(f.run_id))
        aid = B._val(run.adapter_id) if run is not None else None
        if aid is None:
            out[fid] = None
            continue
        aid = int(aid)
        if B._val(f.mate) == 2 and aid + 3 in ads and ads[aid + 3].role == "read2_3prime":
            aid = aid + 3
        out[fid] = ads[aid].seq if aid in ads else None
    return out


def clip_point(seq, ad):
    s, a = seq.upper(), ad.upper()
    for p in range(len(s)):
        m = min(len(a), len(s) - p)
        if m < 5:
            break
        d = sum(1 for j in range(m) if s[p + j] != a[j] or s[p + j] == "N" or a[j] == "N")
        if d <= m // 10:
            return p
    return None


def test_offset_detect_tiles_and_filter(spark, folder):
    recs = B.valid(folder)
    files = B.unique_files(folder)
    runs = {int(r.run_id): r for r in B.load(folder, "seq_runs").itertuples(index=False)}
    ext = {}
    for r in recs:
        if r["phred"]:
            a, b = ext.get(r["file_id"], (10 ** 9, -1))
            ext[r["file_id"]] = (min(a, min(map(ord, r["phred"]))), max(b, max(map(ord, r["phred"]))))
    det = []
    for f, (lo, hi) in ext.items():
        d = 33 if lo < 59 else 64 if hi > 74 else None
        rec = None
        if f in files and int(files[f].run_id) in runs:
            rec = B._val(runs[int(files[f].run_id)].qual_offset)
        det.append(dict(file_id=f, min_char=lo, max_char=hi, detected=d, recorded=rec,
                        conflict=d is not None and rec is not None and d != rec))
    assert_same(q.phred_offset_detect(spark, folder), det)
    heads = {(r[0], r[1]): r for r in rows_of(q.header_fields_parse(spark, folder))}
    offs = B.offsets(folder, recs)
    tiles = defaultdict(lambda: [0, 0, 0])
    for r in recs:
        tile = heads[(r["file_id"], r["read_idx"])][6]
        if tile is not None:
            t = tiles[(r["file_id"], tile)]
            t[0] += 1; t[1] += len(r["phred"]); t[2] += sum(ord(c) - offs[r["file_id"]] for c in r["phred"])
    assert_same(q.per_tile_quality(spark, folder),
                [dict(file_id=f, tile=t, reads=a, bases=b, mean_q=c / b if b else None) for (f, t), (a, b, c) in tiles.items()])
    chosen = B.latest(folder)
    flagged_pairs = set()
    for m in mates(folder):
        if heads[(m["file_id"], m["read_idx"])][10] is True:
            flagged_pairs.add((m["run_id"], m["lane"], m["pair_id"]))
    mate_files = {fid: (int(f.run_id), int(f.lane)) for fid, f in chosen.items() if B._val(f.mate) in (1, 2)}
    kept = []
    for r in recs:
        if heads[(r["file_id"], r["read_idx"])][10] is True:
            continue
        if r["file_id"] in mate_files and (*mate_files[r["file_id"]], B.pair_id(r["name1"])) in flagged_pairs:
            continue
        kept.append(dict(file_id=r["file_id"], read_idx=r["read_idx"], name1=r["name1"]))
    assert_same(q.filtered_reads_drop(spark, folder), kept)


def test_approximations(spark, folder):
    recs = B.valid(folder)
    per = defaultdict(list)
    for r in recs:
        per[r["file_id"]].append(r)
    got = {r[0]: r for r in rows_of(q.approx_distinct_sequences(spark, folder))}
    for f, rs in per.items():
        ne = [r["seq"].upper() for r in rs if r["seq"]]
        if ne:
            assert got[f][1] == len(ne)
            assert abs(got[f][2] - len(set(ne))) <= 0.05 * len(set(ne))
    qs = {r[0]: r for r in rows_of(q.approx_read_length_quantiles(spark, folder))}
    for f, rs in per.items():
        lens = sorted(B.std_prefix(r["phred"]) for r in rs)
        for i, p in enumerate([0.5, 0.9, 0.99]):
            exact = lens[max(1, math.ceil(p * len(lens))) - 1]
            v = qs[f][1 + i]
            rank_ok = any(abs(k - math.ceil(p * len(lens))) <= 0.01 * len(lens) + 1
                          for k, x in enumerate(lens, 1) if x == v)
            assert abs(v - exact) <= 0.02 * max(exact, 1) or rank_ok
    sample = q.sampled_trim_preview(spark, folder).toPandas()
    n = len(recs)
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    by_key = {(r["file_id"], r["read_idx"]): r for r in recs}
    for row in sample.itertuples(index=False):
        r = by_key[(row.file_id, row.read_idx)]
        assert row.trailingTrim == B.compat_trailing(r["seq"], r["phred"])
        assert row.leadingTrim == B.compat_leading(r["seq"], r["phred"])
    again = q.sampled_trim_preview(spark, folder).toPandas()
    assert sorted(map(tuple, again.values.tolist())) == sorted(map(tuple, sample.values.tolist()))


def test_preview_job(spark, folder):
    recs = sorted(B.valid(folder), key=lambda r: (r["file_id"], r["read_idx"]))[:10]
    assert_same(q.trim_preview_job(spark, folder),
                [dict(file_id=r["file_id"], read_idx=r["read_idx"], original=r["seq"],
                      leadingTrim=B.compat_leading(r["seq"], r["phred"]),
                      trailingTrim=B.compat_trailing(r["seq"], r["phred"])) for r in recs])


def test_ingest_jobs(spark, folder):
    cols = ["path", "read_idx", "file_id", "run_id", "run_name", "mate", "name1", "seq", "name2", "phred", "qual_offset"]
    full = q.reads_ingest_job(spark, folder)
    exp = reads_table(folder)
    assert_same(full, exp, cols)
    assert_same(q.reads_ingest_incremental(spark, folder), exp, cols)
    export = [dict(r, mate=r["mate"] if r["mate"] is not None else 0) for r in exp]
    assert_same(q.fastq_export_by_run(spark, folder), export,
                ["run_name", "mate", "path", "read_idx", "name1", "seq", "name2", "phred"])


def test_incremental_rerun_changes_nothing(spark):
    from readsmith.plans.inputs import Inputs
    from readsmith.plans.jobs import delivery_batches, merge_deliveries
    from readsmith.tables import new_work_dir

    folder = folder_of("sf0.001")
    t = Inputs(spark, folder)
    table = new_work_dir(spark, "incremental-test")
    from pyspark.sql import functions as F

    first = delivery_batches(t.files, 2).where(F.col("batch") == 0).drop("batch")
    assert merge_deliveries(spark, t.lines, first, t.runs, table)
    before = rows_of(spark.read.parquet(table + "/data"))
    assert not merge_deliveries(spark, t.lines, first, t.runs, table)
    assert rows_of(spark.read.parquet(table + "/data")) == before


def test_streams_match_batch(spark, folder):
    parsed = B.parse(folder)
    files = B.unique_files(folder)
    per = defaultdict(lambda: dict(deliveries=set(), reads=0, bases=0, kept=0, invalid=0))
    for r in parsed:
        if r["file_id"] not in files:
            continue
        d = per[int(files[r["file_id"]].run_id)]
        d["deliveries"].add(r["file_id"])
        if r["valid"]:
            d["reads"] += 1; d["bases"] += len(r["seq"]); d["kept"] += B.std_prefix(r["phred"])
        else:
            d["invalid"] += 1
    exp = [dict(run_id=k, deliveries=len(v["deliveries"]), reads=v["reads"], bases=v["bases"], kept=v["kept"],
                invalid=v["invalid"]) for k, v in per.items()]
    assert_same(q.stream_qc_per_run(spark, folder), exp)
    runs = {int(r.run_id): r for r in B.load(folder, "seq_runs").itertuples(index=False)}
    late = defaultdict(list)
    for fid, f in files.items():
        if int(f.run_id) in runs:
            late[int(f.run_id)].append(B._val(f.arrived_at))
    import pandas as pd
    exp2 = []
    for run, arr in late.items():
        s = runs[run].started_at
        known = [a for a in arr if a is not None]
        exp2.append(dict(run_id=run, deliveries=len(arr), unknown=len(arr) - len(known),
                         early=sum(a < s for a in known), late=sum(a > s + pd.Timedelta(days=7) for a in known),
                         first_arrival=min(known) if known else None, last_arrival=max(known) if known else None))
    assert_same(q.stream_delivery_lateness(spark, folder), exp2)


def test_reference_and_sam_jobs(spark, folder):
    assert_same(q.reference_ingest_job(spark, folder), B.contigs(folder))
    recs = B.sam_records(folder)
    got = q.sam_ingest_job(spark, folder).toPandas()
    got_rows = sorted((r.sam_id, r.line_no, r.qname, r.flag, r.pos, r.tlen, r.seq, tuple(sorted(dict(r.tags).items())))
                      for r in got.itertuples(index=False))
    exp_rows = sorted((r["sam_id"], r["line_no"], r["qname"], r["flag"], r["pos"], r["tlen"], r["seq"],
                       tuple(sorted(r["tags"].items()))) for r in recs)
    assert got_rows == exp_rows
    sam = B.load(folder, "sam_lines")
    sq = sam[sam.line.str.startswith("@SQ")].sort_values(["sam_id", "line_no"])
    lens = {c["contig"]: c["length"] for c in B.contigs(folder)}
    hdr = {}
    for sid, line in zip(sq.sam_id, sq.line):
        f = dict(x.split(":", 1) for x in line.split("\t")[1:] if ":" in x)
        if "SN" in f and (int(sid), f["SN"]) not in hdr:
            ln = int(f["LN"]) if f.get("LN", "").isdigit() else None
            ref = lens.get(f["SN"])
            hdr[(int(sid), f["SN"])] = dict(sam_id=int(sid), contig=f["SN"], length=ln, ref_length=ref,
                                            matches=ref is not None and ref == ln)
    assert_same(q.sam_header_contigs(spark, folder), list(hdr.values()))
    first_sid = min(sid for sid, _ in hdr)
    order = {}
    for sid, line in zip(sq.sam_id, sq.line):
        if int(sid) == first_sid:
            f = dict(x.split(":", 1) for x in line.split("\t")[1:] if ":" in x)
            order.setdefault(f.get("SN"), len(order))
    key = sorted(recs, key=lambda r: (2 if r["rname"] == "*" else 0 if r["rname"] in order else 1,
                                      order.get(r["rname"], 0), r["rname"], r["pos"], r["sam_id"], r["line_no"]))
    assert_same(q.sam_coordinate_sort(spark, folder),
                [dict(sam_id=r["sam_id"], line_no=r["line_no"], rank=i + 1, rname=r["rname"], pos=r["pos"])
                 for i, r in enumerate(key)])


def test_alignment_reports(spark):
    small = folder_of("sf0.001")
    recs = B.valid(small)
    cs = B.contigs(small)
    lens = {(r["file_id"], r["read_idx"]): len(r["seq"]) for r in recs}
    hits = np_align([(dict(file_id=r["file_id"], read_idx=r["read_idx"]), r["seq"]) for r in recs if len(r["seq"]) >= 72], cs)
    by = defaultdict(list)
    for h in hits:
        by[(h["file_id"], h["read_idx"])].append(h)
    nbest = {}
    for k, v in by.items():
        lo = min(h["mismatches"] for h in v)
        nbest[k] = [h for h in v if h["mismatches"] == lo]
    rate = defaultdict(lambda: [0, 0, 0])
    for r in recs:
        d = rate[r["file_id"]]
        if len(r["seq"]) >= 72:
            k = (r["file_id"], r["read_idx"])
            d[0] += 1; d[1] += k in by; d[2] += k in nbest and len(nbest[k]) == 1
    assert_same(q.mapping_rate_per_file(spark, small),
                [dict(file_id=f, reads=a, aligned=b, unique_reads=c, rate=b / a if a else None) for f, (a, b, c) in rate.items()])
    trimmed = [(dict(file_id=r["file_id"], read_idx=r["read_idx"]), r["seq"][:B.std_prefix(r["phred"])])
               for r in recs if B.std_prefix(r["phred"]) >= 72]
    thits = {(h["file_id"], h["read_idx"]) for h in np_align(trimmed, cs)}
    per = defaultdict(lambda: [0, 0, 0, 0])
    for r in recs:
        d = per[r["file_id"]]
        k = (r["file_id"], r["read_idx"])
        d[0] += 1; d[1] += k in by; d[2] += B.std_prefix(r["phred"]) >= 72; d[3] += k in thits
    assert_same(q.trim_then_align_rate(spark, small),
                [dict(file_id=f, reads=a, raw_aligned=b, trimmed_len72=c, trimmed_aligned=d) for f, (a, b, c, d) in per.items()])
    uniq = {k: v[0] for k, v in nbest.items() if len(v) == 1}
    pairs = defaultdict(dict)
    for m in mates(small):
        pairs[(m["run_id"], m["lane"], m["pair_id"])][m["mate"]] = m
    conc = []
    for k, d in pairs.items():
        if 1 in d and 2 in d:
            a = uniq.get((d[1]["file_id"], d[1]["read_idx"]))
            b = uniq.get((d[2]["file_id"], d[2]["read_idx"]))
            if a and b and a["contig"] == b["contig"] and a["strand"] != b["strand"]:
                plus, minus = (a, b) if a["strand"] == "+" else (b, a)
                mlen = lens[(minus["file_id"], minus["read_idx"])]
                ins = minus["pos"] + mlen - plus["pos"]
                if plus["pos"] <= minus["pos"] and 1 <= ins <= 1000:
                    conc.append(dict(run_id=k[0], lane=k[1], pair_id=k[2], contig=a["contig"], pos1=a["pos"],
                                     pos2=b["pos"], insert_size=ins))
    assert_same(q.align_pairs_concordant(spark, small), conc)


def test_trimmer_chain(spark, folder):
    from tests.test_more_queries import adapters_by_file, clip_point

    recs = B.valid(folder)
    offs = B.offsets(folder, recs)
    ads = adapters_by_file(folder)
    chosen = B.latest(folder)
    exp = []
    for r in recs:
        f = chosen.get(r["file_id"])
        if f is None:
            continue
        o = offs[r["file_id"]]
        ph = "".join(chr(max(ord(c) - 31, 33)) for c in r["phred"]) if o == 64 else r["phred"]
        s = r["seq"]
        ad = ads.get(r["file_id"])
        p = clip_point(s, ad) if ad else None
        if p is not None:
            s, ph = s[:p], ph[:p]
        qs = [ord(c) - 33 for c in ph]
        a = 0
        while a < len(qs) and qs[a] < 3:
            a += 1
        b = len(qs)
        while b > a and qs[b - 1] < 3:
            b -= 1
        s, ph, qs = s[a:b], ph[a:b], qs[a:b]
        n = len(qs)
        k = n
        if n == 0:
            k = 0
        elif n < 4:
            k = n if sum(qs) >= 15 * n else 0
        else:
            for i in range(n - 3):
                if sum(qs[i:i + 4]) < 60:
                    k = i
                    break
        s, ph = s[:k], ph[:k]
        if len(s) >= 36:
            exp.append(dict(path=f.path, read_idx=r["read_idx"], name1=r["name1"], seq=s, phred=ph))
    assert_same(q.trimmer_chain(spark, folder), exp)


def test_hits_to_sam_round_trip(spark):
    from readsmith.sources.sam import parse_sam

    small = folder_of("sf0.001")
    rendered = q.hits_to_sam(spark, small)
    lines = rendered.select(F.lit(0).cast("long").alias("sam_id"), F.monotonically_increasing_id().alias("line_no"),
                            "line")
    good, bad = parse_sam(lines)
    assert bad.count() == 0
    best = rows_of(q.align_best_hits(spark, small).select("contig", "pos", "strand", "mismatches"))
    back = rows_of(good.selectExpr("rname as contig", "pos",
                                   "case when flag & 16 != 0 then '-' else '+' end as strand",
                                   "cast(tags['NM'] as int) as mismatches"))
    assert back == best


def test_duplicate_marking(spark):
    """Three pairs at the same two ends, one that shares a single end with them, and a lone read there."""
    from readsmith.operators.sam_ops import mark_duplicates

    rows = [("a", 99, 100, "10M", "IIIIIIIIII"), ("a", 147, 300, "10M", "IIIIIIIIII"),
            ("b", 99, 102, "2S8M", "##########"), ("b", 147, 300, "8M2S", "##########"),  # the same unclipped ends
            ("c", 163, 100, "10M", "5555555555"), ("c", 83, 300, "10M", "5555555555"),
            ("d", 99, 100, "10M", "##########"), ("d", 147, 350, "10M", "##########"),
            ("e", 0, 100, "10M", "##########"), ("a", 355, 100, "10M", "*"), ("f", 4, 0, "*", "IIII")]
    aln = spark.createDataFrame([(1, i, n, "chr1", f, c, p, q) for i, (n, f, p, c, q) in enumerate(rows)],
                                "sam_id long, line_no long, qname string, rname string, flag int, cigar string, pos long, qual string")
    got = {r.line_no for r in mark_duplicates(aln).collect() if r.duplicate}
    assert got == {2, 3, 4, 5}


def test_qc_stream_survives_restarts_and_split_records(spark):
    import tempfile

    from readsmith.streaming.qc_stream import run_totals, start_qc_stream

    folder = folder_of("odd")
    lines = spark.read.parquet(f"{folder}/fastq_lines.parquet")
    files = spark.read.parquet(f"{folder}/fastq_files.parquet")
    root = tempfile.mkdtemp(prefix="readsmith-qc-")
    landing = f"{root}/landing"
    # Three waves cut by a hash of the row, so records straddle waves; wave 3 repeats part of wave 1.
    wave = (F.abs(F.xxhash64("file_id", "line_no")) % 3)
    parts = [lines.where(wave == 0), lines.where(wave == 1), lines.where(wave == 2).unionByName(
        lines.where((wave == 0) & (F.col("line_no") % 5 == 0)))]
    os.makedirs(landing)
    stream = spark.readStream.schema("file_id bigint, line_no bigint, line string").parquet(landing)
    for i, part in enumerate(parts):
        part.write.parquet(f"{root}/w{i}")
        for name in os.listdir(f"{root}/w{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{root}/w{i}/{name}", f"{landing}/w{i}-{name}")
        start_qc_stream(spark, stream, files, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    assert_same(run_totals(spark, f"{root}/out"), rows_as_dicts(q.stream_qc_per_run(spark, folder)))


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    folder = folder_of("sf0.001")
    for name in ["fastq_lines", "fastq_files", "seq_runs"]:
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream in [q.stream_delivery_lateness, q.stream_qc_per_run]:
        assert rows_of(stream(spark, str(tmp_path))) == rows_of(stream(spark, folder))


def rows_as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_reads_ingest_rerun_publishes_a_new_version(spark):
    from readsmith.plans.inputs import Inputs
    from readsmith.plans.jobs import reads_ingest_job
    from readsmith.tables import new_work_dir

    t = Inputs(spark, folder_of("sf0.001"))
    table = new_work_dir(spark, "ingest-rerun")
    first = rows_of(reads_ingest_job(spark, t.lines, t.files, t.runs, table))
    second = rows_of(reads_ingest_job(spark, t.lines, t.files, t.runs, table))
    assert first == second
    local = table[len("file:"):] if table.startswith("file:") else table
    pointers = [p for p in os.listdir(local) if p.startswith("_LATEST-")]
    assert len(pointers) == 2


def test_sam_quarantine(spark, folder):
    from readsmith.sources.sam import parse_sam

    sam = B.load(folder, "sam_lines")
    bad = []
    for sid, no, line in sam.drop_duplicates(["sam_id", "line_no"]).itertuples(index=False):
        if line.startswith("@") or line == "":
            continue
        f = line.split("\t")
        if len(f) < 11:
            bad.append((int(sid), int(no), "too_few_fields"))
            continue
        try:
            [int(f[i]) for i in (1, 3, 4, 7, 8)]
        except ValueError:
            bad.append((int(sid), int(no), "bad_number"))
    _, quarantine = parse_sam(spark.read.parquet(f"{folder}/sam_lines.parquet"))
    assert rows_of(quarantine.select("sam_id", "line_no", "reason")) == sorted(bad, key=repr)
    assert len(bad) > 0
