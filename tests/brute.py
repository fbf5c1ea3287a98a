"""Plain-Python reference implementations, written from the definitions, used to check the Spark queries.

They load whole tables into memory and loop per row: fine for test data only.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pandas as pd

BAD = "!\"#$%&"


def load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _val(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def parse(folder):
    lines = load(folder, "fastq_lines")
    files = defaultdict(dict)
    for fid, no, line in lines.itertuples(index=False):
        if line.endswith("\r"):
            line = line[:-1]
        files[int(fid)][int(no)] = line
    out = []
    for fid, ls in files.items():
        nonempty = [n for n, l in ls.items() if l != ""]
        if not nonempty:
            continue
        last = max(nonempty)
        for r in range(last // 4 + 1):
            f = [ls.get(4 * r + i) if 4 * r + i <= last else None for i in range(4)]
            n1, s, n2, p = f
            if any(x is None for x in f):
                reason = "short_record"
            elif not n1.startswith("@"):
                reason = "bad_header"
            elif not n2.startswith("+"):
                reason = "bad_separator"
            elif len(s) != len(p):
                reason = "length_mismatch"
            else:
                reason = None
            out.append(dict(file_id=fid, read_idx=r, name1=n1, seq=s, name2=n2, phred=p,
                            valid=reason is None, reason=reason))
    return out


def valid(folder):
    return [r for r in parse(folder) if r["valid"]]


def compat_trailing(seq, phred, bad=BAD):
    cut = len(seq)
    for ch in bad:
        i = phred.find(ch)
        if i > 0:
            cut = min(cut, i)
    return seq[:cut]


def compat_leading(seq, phred, bad=BAD):
    h = 0
    for ch in bad:
        h = max(h, phred.rfind(ch))
    return " " * h + seq[h + 1:]


def std_prefix(phred, bad=BAD):
    k = 0
    while k < len(phred) and phred[k] not in bad:
        k += 1
    return k


def std_suffix(phred, bad=BAD):
    k = 0
    while k < len(phred) and phred[len(phred) - 1 - k] not in bad:
        k += 1
    return k


def unique_files(folder):
    f = load(folder, "fastq_files").drop_duplicates("file_id")
    return {int(r.file_id): r for r in f.itertuples(index=False)}


def latest(folder):
    by_path = defaultdict(list)
    for fid, r in unique_files(folder).items():
        by_path[r.path].append(r)

    def key(r):
        a = _val(r.arrived_at)
        return (a is not None, a if a is not None else pd.Timestamp(0, tz="UTC"), r.file_id)

    return {max(rs, key=key).file_id: max(rs, key=key) for rs in by_path.values()}


def offsets(folder, recs):
    runs = {int(r.run_id): r for r in load(folder, "seq_runs").itertuples(index=False)}
    files = unique_files(folder)
    ext = {}
    for r in recs:
        if r["phred"]:
            lo, hi = min(map(ord, r["phred"])), max(map(ord, r["phred"]))
            a, b = ext.get(r["file_id"], (10 ** 9, -1))
            ext[r["file_id"]] = (min(a, lo), max(b, hi))
    out = {}
    for fid in {r["file_id"] for r in recs}:
        rec = None
        if fid in files:
            rec = _val(runs[int(files[fid].run_id)].qual_offset) if int(files[fid].run_id) in runs else None
        det = None
        if fid in ext:
            lo, hi = ext[fid]
            det = 33 if lo < 59 else (64 if hi > 74 else None)
        out[fid] = int(rec) if rec is not None else (det if det is not None else 33)
    return out


def pair_id(name1):
    tok = name1.split(" ")[0]
    if tok.startswith("@"):
        tok = tok[1:]
    if tok.endswith("/1") or tok.endswith("/2"):
        tok = tok[:-2]
    return tok


def revcomp(s):
    return s.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def contigs(folder):
    fa = load(folder, "ref_fasta").sort_values("line_no")
    out, cur = [], None
    for line in fa["line"]:
        if line.endswith("\r"):
            line = line[:-1]
        if line.startswith(">"):
            body = line[1:]
            name, _, rest = body.partition(" ")
            cur = dict(contig=name, description=(rest.strip() or None) if " " in body else None, parts=[])
            out.append(cur)
        elif cur is not None:
            t = line.strip()
            if t:
                cur["parts"].append(t)
    res = []
    for c in out:
        s = "".join(c["parts"])
        res.append(dict(contig=c["contig"], description=c["description"], length=len(s),
                        masked=sum(ch.islower() for ch in s if "a" <= ch <= "z"), bases=s.upper()))
    return res


def align(reads, genome, m=2):
    """Every window of every contig against both strands; reads as (key, seq)."""
    hits = []
    for key, seq in reads:
        s = seq.upper()
        rc = revcomp(s)
        L = len(s)
        for c in genome:
            g = c["bases"]
            for p in range(0, len(g) - L + 1):
                w = g[p:p + L]
                for strand, t in (("+", s), ("-", rc)):
                    mm = 0
                    for a, b in zip(t, w):
                        if a != b or b not in "ACGT":
                            mm += 1
                            if mm > m:
                                break
                    if mm <= m:
                        hits.append((*key, c["contig"], p + 1, strand, mm))
    return hits


def sample_key(s):
    return None if s is None else unicodedata.normalize("NFKC", s).strip().lower()


def sam_records(folder):
    sam = load(folder, "sam_lines").drop_duplicates(["sam_id", "line_no"])
    out = []
    for sid, no, line in sam.itertuples(index=False):
        if line.startswith("@") or line == "":
            continue
        f = line.split("\t")
        if len(f) < 11:
            continue
        try:
            nums = [int(f[i]) for i in (1, 3, 4, 7, 8)]
        except ValueError:
            continue
        tags = {}
        for t in f[11:]:
            parts = t.split(":", 2)
            if len(parts) == 3 and parts[0] not in tags:
                tags[parts[0]] = parts[2]
        out.append(dict(sam_id=int(sid), line_no=int(no), qname=f[0], flag=nums[0], rname=f[2], pos=nums[1],
                        mapq=nums[2], cigar=f[5], rnext=f[6], pnext=nums[3], tlen=nums[4], seq=f[9], qual=f[10],
                        tags=tags))
    return out



def parse_wrapped(folder):
    return parse_wrapped_df(load(folder, "fastq_lines"))


def parse_wrapped_df(lines):
    lines = lines.drop_duplicates(["file_id", "line_no"])
    out = []
    for fid, g in lines.groupby("file_id"):
        ls = []
        for no, line in sorted(zip(g.line_no, g.line)):
            if line.endswith("\r"):
                line = line[:-1]
            if line != "":
                ls.append((int(no), line))
        i, idx = 0, 0
        while i < len(ls):
            no, line = ls[i]
            if not line.startswith("@"):
                i += 1
                continue
            name1, i = line, i + 1
            seq = []
            while i < len(ls) and not ls[i][1].startswith("+"):
                seq.append(ls[i][1])
                i += 1
            seq = "".join(seq)
            name2 = phred = None
            if i < len(ls):
                name2, i = ls[i][1], i + 1
                ph = ""
                while len(ph) < len(seq) and i < len(ls):
                    ph += ls[i][1]
                    i += 1
                phred = ph
            out.append(dict(file_id=int(fid), read_idx=idx, line_no=no, name1=name1, seq=seq, name2=name2, phred=phred,
                            valid=name2 is not None and len(phred) == len(seq)))
            idx += 1
    return out
