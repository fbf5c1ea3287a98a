"""Reports and transformations over SAM alignment records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readsmith.operators.ordering import global_rank


def bit(flag: str, mask: int) -> Column:
    return F.col(flag).bitwiseAND(F.lit(mask)) != 0


def flag_stats(aln: DataFrame) -> DataFrame:
    """Per SAM file, counts by the standard flag categories."""
    primary = ~bit("flag", 256) & ~bit("flag", 2048)
    mapped = ~bit("flag", 4)

    def n(cond):
        return F.count(F.when(cond, 1))

    return aln.groupBy("sam_id").agg(
        F.count(F.lit(1)).alias("total"), n(bit("flag", 256)).alias("secondary"),
        n(bit("flag", 2048)).alias("supplementary"), n(bit("flag", 1024)).alias("duplicates"),
        n(primary & mapped).alias("mapped"), n(primary & bit("flag", 1)).alias("paired"),
        n(primary & bit("flag", 1) & bit("flag", 2) & mapped).alias("proper_pairs"),
        n(primary & bit("flag", 1) & mapped & bit("flag", 8)).alias("singletons"),
        n(primary & bit("flag", 64)).alias("read1"), n(primary & bit("flag", 128)).alias("read2"))


def _int_tag(name: str) -> Column:
    v = F.col("tags").getItem(name)
    return F.when(v.rlike(r"^[+-]?\d+$"), v.try_cast("int"))


def tags_wide(aln: DataFrame) -> DataFrame:
    """Common optional tags as typed columns."""
    return aln.select("sam_id", "line_no", _int_tag("NM").alias("nm"), _int_tag("AS").alias("as_score"),
                      _int_tag("XS").alias("xs"), F.col("tags").getItem("RG").alias("rg"),
                      F.col("tags").getItem("XA").alias("xa"), F.col("tags").getItem("CO").alias("comment"))


def to_fastq(aln: DataFrame) -> DataFrame:
    """Original reads of primary records, reverse-strand records turned back."""
    keep = aln.where(~bit("flag", 256) & ~bit("flag", 2048) & (F.col("seq") != "*"))
    rev = bit("flag", 16)
    seq = F.when(rev, F.reverse(F.translate("seq", "ACGT", "TGCA"))).otherwise(F.col("seq"))
    qual = F.when(F.col("qual") == "*", F.repeat(F.lit("!"), F.length("seq"))) \
        .when(rev, F.reverse("qual")).otherwise(F.col("qual"))
    mate = F.when(bit("flag", 64), F.lit(1)).when(bit("flag", 128), F.lit(2)).cast("int")
    out = keep.select("sam_id", "line_no", mate.alias("mate"), seq.alias("seq"), qual.alias("phred"), "qname")
    name1 = F.concat(F.lit("@"), F.col("qname"),
                     F.when(F.col("mate").isNotNull(), F.concat(F.lit("/"), F.col("mate").cast("string")))
                     .otherwise(F.lit("")))
    return out.select("sam_id", "line_no", "mate", name1.alias("name1"), "seq", F.lit("+").alias("name2"), "phred")


def primary_filter(aln: DataFrame, min_mapq: int = 20) -> DataFrame:
    """Primary, mapped, non-duplicate records with mapping quality at least ``min_mapq``."""
    return aln.where(~bit("flag", 4) & ~bit("flag", 256) & ~bit("flag", 1024) & ~bit("flag", 2048)
                     & (F.col("rname") != "*") & (F.col("mapq") >= min_mapq))


def cigar_ops(cigar) -> tuple[Column, Column]:
    """CIGAR lengths (``array<int>``) and operation letters (``array<string>``)."""
    c = F.col(cigar) if isinstance(cigar, str) else cigar
    lens = F.transform(F.regexp_extract_all(c, F.lit(r"(\d+)[MIDNSHP=X]"), F.lit(1)), lambda x: x.cast("int"))
    ops = F.regexp_extract_all(c, F.lit(r"\d+([MIDNSHP=X])"), F.lit(1))
    return lens, ops


def covered_intervals(aln: DataFrame) -> DataFrame:
    """Reference intervals ``[start, end]`` (1-based, inclusive) covered by M, =, X and D operations."""
    lens, ops = cigar_ops("cigar")
    df = aln.select("sam_id", "line_no", "rname", "pos", lens.alias("l"), ops.alias("o"))
    consumes = F.transform(F.arrays_zip("l", "o"),
                           lambda z: F.when(z["o"].isin("M", "=", "X", "D", "N"), z["l"]).otherwise(F.lit(0)))
    df = df.withColumn("c", consumes)
    ivs = F.transform(F.arrays_zip("l", "o"), lambda z, i: F.struct(
        (F.col("pos") + F.aggregate(F.slice(F.col("c"), 1, i), F.lit(0).cast("long"), lambda a, b: a + b)).alias("start"),
        z["l"].alias("n"), z["o"].alias("op")))
    x = df.select("sam_id", "line_no", "rname", F.explode(ivs).alias("iv")) \
        .where(F.col("iv.op").isin("M", "=", "X", "D") & (F.col("iv.n") > 0))
    return x.select("sam_id", "line_no", "rname", F.col("iv.start").alias("start"),
                    (F.col("iv.start") + F.col("iv.n") - 1).alias("end"))


def coverage_depth(aln: DataFrame, min_mapq: int = 20, bin_size: int = 1000) -> DataFrame:
    """Covered (record, position) pairs per contig bin, from CIGAR strings of filtered records."""
    iv = covered_intervals(primary_filter(aln, min_mapq))
    lo = F.floor((F.col("start") - 1) / bin_size)
    hi = F.floor((F.col("end") - 1) / bin_size)
    x = iv.select("rname", "start", "end", F.explode(F.sequence(lo, hi)).alias("bin"))
    covered = F.least(F.col("end"), F.col("bin") * bin_size + bin_size) - \
        F.greatest(F.col("start"), F.col("bin") * bin_size + 1) + 1
    return x.groupBy("rname", F.col("bin").cast("long").alias("bin")).agg(F.sum(covered).cast("long").alias("bases")) \
        .where(F.col("bases") > 0)


def insert_size_histogram(aln: DataFrame) -> DataFrame:
    """Fragment lengths of properly paired first mates, per SAM file."""
    ok = bit("flag", 1) & bit("flag", 2) & bit("flag", 64) & ~bit("flag", 4) & ~bit("flag", 8) & \
        ~bit("flag", 256) & ~bit("flag", 1024) & ~bit("flag", 2048) & (F.col("tlen") != 0)
    return aln.where(ok).groupBy("sam_id", F.abs("tlen").cast("long").alias("insert_size")) \
        .agg(F.count(F.lit(1)).alias("pairs"))


def mismatch_rate_by_contig(aln: DataFrame, min_mapq: int = 20) -> DataFrame:
    """Edits per aligned base per contig, from NM tags of filtered records."""
    lens, ops = cigar_ops("cigar")
    df = primary_filter(aln, min_mapq).withColumn("nm", _int_tag("NM")).where(F.col("nm").isNotNull())
    aligned = F.aggregate(F.arrays_zip(lens.alias("l"), ops.alias("o")), F.lit(0).cast("long"),
                          lambda a, z: a + F.when(z["o"].isin("M", "=", "X"), z["l"]).otherwise(F.lit(0)))
    g = df.groupBy("rname").agg(F.count(F.lit(1)).alias("records"), F.sum(aligned).cast("long").alias("aligned_bases"),
                                F.sum("nm").cast("long").alias("edits"))
    return g.withColumn("rate", F.when(F.col("aligned_bases") > 0, F.col("edits") / F.col("aligned_bases")))


def pair_consistency(aln: DataFrame) -> DataFrame:
    """Read names whose primary records do not form one consistent mate pair."""
    p = aln.where(~bit("flag", 256) & ~bit("flag", 2048))
    rec = F.struct("rname", "pos", F.when(F.col("rnext") == "=", F.col("rname")).otherwise(F.col("rnext")).alias("rn"),
                   F.col("pnext").alias("pn"))
    g = p.groupBy("sam_id", "qname").agg(
        F.count(F.when(bit("flag", 64), 1)).alias("n1"), F.count(F.when(bit("flag", 128), 1)).alias("n2"),
        F.count(F.when(~bit("flag", 64) & ~bit("flag", 128), 1)).alias("n0"),
        F.max(F.when(bit("flag", 64), rec)).alias("a"), F.max(F.when(bit("flag", 128), rec)).alias("b"))
    mate_ok = (F.col("a.rn") == F.col("b.rname")) & (F.col("a.pn") == F.col("b.pos")) & \
        (F.col("b.rn") == F.col("a.rname")) & (F.col("b.pn") == F.col("a.pos"))
    problem = F.when((F.col("n1") == 0) & (F.col("n2") == 0), F.lit("single_end")) \
        .when((F.col("n1") == 0) | (F.col("n2") == 0), F.lit("missing_mate")) \
        .when((F.col("n1") > 1) | (F.col("n2") > 1) | (F.col("n0") > 0), F.lit("extra_records")) \
        .when(~F.coalesce(mate_ok, F.lit(False)), F.lit("mate_fields"))
    return g.withColumn("problem", problem).where(F.col("problem").isNotNull()) \
        .select("sam_id", "qname", "n1", "n2", "n0", "problem")


def contig_order(sam_lines: DataFrame) -> DataFrame:
    """``rname, contig_rank``: contigs in the order of the first @SQ lines of the smallest sam_id."""
    from readsmith.sources.sam import header_contigs

    h = header_contigs(sam_lines)
    first_file = h.agg(F.min("sam_id").alias("sam_id"))
    firsts = h.join(first_file, "sam_id").groupBy("contig").agg(F.min("line_no").alias("contig_rank"))
    return firsts.select(F.col("contig").alias("rname"), "contig_rank")


def coordinate_sort(aln: DataFrame, sam_lines: DataFrame) -> DataFrame:
    """Every record with its 1-based rank in coordinate order across files.

    Known contigs follow the header order, other names follow in name order,
    and unmapped ``*`` records come last.
    """
    order = contig_order(sam_lines)
    df = aln.join(order, "rname", "left").withColumn(
        "_g", F.when(F.col("rname") == "*", F.lit(2)).when(F.col("contig_rank").isNull(), F.lit(1)).otherwise(F.lit(0)))
    ranked = global_rank(df.select("sam_id", "line_no", "rname", "pos", "_g", "contig_rank"),
                         ["_g", "contig_rank", "rname", "pos", "sam_id", "line_no"])
    return ranked.select("sam_id", "line_no", "rank", "rname", "pos")


def header_check(sam_lines: DataFrame, reference_lengths: DataFrame) -> DataFrame:
    """@SQ entries per SAM file beside the reference length of the same contig."""
    from readsmith.sources.sam import header_contigs

    h = header_contigs(sam_lines).where(F.col("contig").isNotNull())
    first = h.groupBy("sam_id", "contig").agg(F.min(F.struct("line_no", "length")).alias("_f"))
    ref = reference_lengths.select("contig", F.col("length").alias("ref_length"))
    out = first.select("sam_id", "contig", F.col("_f.length").alias("length")).join(ref, "contig", "left")
    return out.select("sam_id", "contig", "length", "ref_length",
                      F.coalesce(F.col("ref_length") == F.col("length"), F.lit(False)).alias("matches"))


def mark_duplicates(aln: DataFrame) -> DataFrame:
    """Flag copies of one fragment: same file, and the same contig, strand and unclipped 5' position at every end.

    A fragment is all primary mapped records of one name, so mates are kept or marked
    together, and fragments that share one end only are no copies.  Of equal fragments the one
    with the highest sum of base qualities stays (then the one that comes first).
    Unmapped, secondary and supplementary records are never marked.
    """
    lens, ops = cigar_ops("cigar")
    z = F.arrays_zip(lens.alias("l"), ops.alias("o"))
    ref_len = F.aggregate(z, F.lit(0).cast("long"),
                          lambda a, e: a + F.when(e["o"].isin("M", "=", "X", "D", "N"), e["l"]).otherwise(F.lit(0)))
    lead_clip = F.when(F.element_at(ops, 1).isin("S", "H"), F.element_at(lens, 1)).otherwise(F.lit(0))
    tail_clip = F.when(F.element_at(ops, -1).isin("S", "H"), F.element_at(lens, -1)).otherwise(F.lit(0))
    rev = bit("flag", 16)
    five_prime = F.when(rev, F.col("pos") + ref_len - 1 + tail_clip).otherwise(F.col("pos") - lead_clip)
    eligible = ~bit("flag", 4) & ~bit("flag", 256) & ~bit("flag", 2048) & (F.col("cigar") != "*")
    qsum = F.aggregate(F.transform(F.split("qual", ""), lambda c: F.ascii(c)), F.lit(0).cast("long"),
                       lambda a, b: a + b)
    base = aln.select("sam_id", "line_no", "qname", "rname", "flag", "cigar", "pos", "qual")
    cand = base.where(eligible).select(
        "sam_id", "line_no", F.coalesce("qname", F.col("line_no").cast("string")).alias("qname"), F.struct("rname", five_prime.alias("five"), rev.alias("rev")).alias("end"),
        F.when(F.col("qual") == "*", F.lit(0).cast("long")).otherwise(qsum).alias("score"))
    fragments = cand.groupBy("sam_id", "qname").agg(F.sort_array(F.collect_list("end")).alias("ends"), F.sum("score").alias("score"),
                                                    F.min("line_no").alias("first"))
    best = fragments.groupBy("sam_id", "ends").agg(F.max(F.struct("score", (-F.col("first")).alias("neg_line"))).alias("_b"))
    copies = fragments.join(best, ["sam_id", "ends"]).where(F.col("first") != -F.col("_b.neg_line")).select("sam_id", "qname")
    marked = cand.join(copies, ["sam_id", "qname"]).select("sam_id", "line_no", F.lit(True).alias("duplicate"))
    return base.select("sam_id", "line_no").join(marked, ["sam_id", "line_no"], "left") \
        .select("sam_id", "line_no", F.coalesce("duplicate", F.lit(False)).alias("duplicate"))
