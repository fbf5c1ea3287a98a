"""Compare aligned reads with the reference: variants, and the error rate behind each quality score.

Reads are cut into runs of bases that lie on neighbouring positions.  For variants the
runs are range-partitioned by position first: most bases of one position then meet in
one task and are combined there, and deeply covered places are split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readsmith.functions.dna import chars
from readsmith.functions.patterns import DEFAULT_BAD_SCORES
from readsmith.operators.sam_ops import cigar_ops, primary_filter
from readsmith.sources import fasta as fa

BASES = ("A", "C", "G", "T")
TILE = 1000
ON_READ = ("M", "I", "S", "=", "X")
ON_REFERENCE = ("M", "D", "N", "=", "X")


def _total(ops: Column, kinds: tuple[str, ...]) -> Column:
    return F.aggregate(ops, F.lit(0).cast("long"), lambda a, e: a + F.when(e["o"].isin(*kinds), e["l"]).otherwise(F.lit(0)))


def comparable_records(aln: DataFrame) -> DataFrame:
    """Primary, well-mapped records whose CIGAR string and qualities fit their bases.

    ``ops`` holds the CIGAR operations, and ``first`` and ``last`` are the positions that the record spans.
    """
    lens, ops = cigar_ops("cigar")
    records = primary_filter(aln).withColumn("ops", F.arrays_zip(lens.alias("l"), ops.alias("o"))).where(
        (_total(F.col("ops"), ON_READ) == F.length("seq")) & ((F.col("qual") == "*") | (F.length("qual") == F.length("seq"))))
    return records.select("sam_id", "line_no", F.col("tags")["RG"].alias("rg"), F.col("rname").alias("contig"), "seq", "qual", "ops", F.col("pos").alias("first"),
                          (F.col("pos") + _total(F.col("ops"), ON_REFERENCE) - 1).alias("last"))


def cigar_runs(records: DataFrame) -> DataFrame:
    """Each CIGAR operation of ``comparable_records`` in ``run``: ``op``, its length ``n``, and where it begins in the read (``at``) and on the contig (``start``), both 1-based."""
    before = lambda i, kinds: _total(F.slice("ops", F.lit(1), i), kinds)
    runs = F.transform("ops", lambda e, i: F.struct(e["o"].alias("op"), e["l"].alias("n"), (before(i, ON_READ) + 1).cast("int").alias("at"),
                                                    (F.col("first") + before(i, ON_REFERENCE)).alias("start")))
    return records.withColumn("run", F.explode(runs)).drop("ops")


def aligned_runs(aln: DataFrame) -> DataFrame:
    """Runs of upper-case bases on neighbouring positions: ``sam_id, line_no, rg, contig, start, bases, quals``.

    Taken from ``comparable_records``.  ``start`` is 1-based; ``quals`` is null for records without qualities.
    """
    found = cigar_runs(comparable_records(aln)).where(F.col("run.op").isin("M", "=", "X") & (F.col("run.n") > 0))
    cut = lambda c: F.col(c).substr(F.col("run.at"), F.col("run.n"))
    return found.select("sam_id", "line_no", "rg", "contig", "run.start", F.upper(cut("seq")).alias("bases"),
                        F.when(F.col("qual") != "*", cut("qual")).alias("quals"))


def variants(runs: DataFrame, fasta: DataFrame, bad: str = DEFAULT_BAD_SCORES, min_count: int = 2, min_share: float = 0.2) -> DataFrame:
    """Bases that differ from the reference: ``contig, pos, ref, alt, alt_count, depth, share, called``.

    Bases with a quality character in ``bad`` don't count.  A variant is called
    from ``min_count`` reads and a ``min_share`` of the depth on.
    """
    usable = F.zip_with(chars("bases"), chars(F.coalesce("quals", F.repeat(F.lit("I"), F.length("bases")))),
                        lambda b, q: F.when(b.isin(*BASES) & ~q.isin(*bad), b))
    seen = runs.repartitionByRange("contig", "start", "sam_id", "line_no").select("contig", "start", F.posexplode(usable).alias("at", "base"))
    counts = seen.where(F.col("base").isNotNull()).groupBy("contig", (F.col("start") + F.col("at")).alias("pos")).agg(
        *[F.count(F.when(F.col("base") == b, 1)).alias(b) for b in BASES])
    tiles = fa.tiles(fasta, TILE, 0).select("contig", "tile_no", F.col("bases").alias("tile"))
    ref = F.col("tile").substr(((F.col("pos") - 1) % TILE + 1).cast("int"), F.lit(1))
    placed = counts.withColumn("tile_no", F.floor((F.col("pos") - 1) / TILE)).join(tiles, ["contig", "tile_no"]).withColumn("ref", ref)
    each = F.explode(F.array(*[F.struct(F.lit(b).alias("alt"), F.col(b).alias("alt_count")) for b in BASES]))
    out = placed.where(F.col("ref").isin(*BASES)).select("contig", "pos", "ref", sum(F.col(b) for b in BASES).alias("depth"), each.alias("v")) \
        .select("contig", "pos", "ref", "v.*", "depth").where((F.col("alt") != F.col("ref")) & (F.col("alt_count") > 0)) \
        .withColumn("share", F.col("alt_count") / F.col("depth"))
    return out.withColumn("called", (F.col("alt_count") >= min_count) & (F.col("share") >= min_share))


def quality_errors(runs: DataFrame, fasta: DataFrame, called: DataFrame) -> DataFrame:
    """Observed errors by read group and reported quality: ``rg, q, n, e, new_q``.

    Positions in ``called`` (``contig, pos``) are left out, since reads differ there for a
    reason.  ``new_q`` starts from the reported quality and moves to the observed rate as reads add up.
    """
    hidden = called.groupBy("contig", F.floor((F.col("pos") - 1) / TILE).alias("tile_no")).agg(
        F.collect_set(((F.col("pos") - 1) % TILE).cast("int")).alias("hidden"))
    tiles = fa.tiles(fasta, TILE, 0).select("contig", "tile_no", "bases").join(hidden, ["contig", "tile_no"], "left")
    letters = F.transform(chars("bases"), lambda b, i: F.when(F.coalesce(F.array_contains("hidden", i), F.lit(False)), F.lit("N")).otherwise(b))
    tiles = tiles.select("contig", "tile_no", F.when(F.col("hidden").isNull(), F.col("bases")).otherwise(F.array_join(letters, "")).alias("tile"))

    first, last = F.col("start") - 1, F.col("start") + F.length("bases") - 2
    spread = runs.where(F.col("quals").isNotNull()).withColumn("tile_no", F.explode(F.sequence(F.floor(first / TILE), F.floor(last / TILE))))
    skip = F.greatest(F.lit(0), F.col("tile_no") * TILE - first).cast("int")  # bases on tiles before this one
    at = F.greatest(F.lit(0), first - F.col("tile_no") * TILE).cast("int")
    met = spread.join(tiles, ["contig", "tile_no"]).select("rg", F.explode(F.arrays_zip(
        chars(F.col("bases").substr(skip + 1, TILE - at)).alias("base"), chars(F.col("quals").substr(skip + 1, TILE - at)).alias("qual"),
        chars(F.col("tile").substr(at + 1, F.length("bases") - skip)).alias("ref"))).alias("x"))
    met = met.where(F.col("x.base").isin(*BASES) & F.col("x.ref").isin(*BASES))
    table = met.groupBy("rg", (F.ascii("x.qual") - 33).alias("q")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("x.base") != F.col("x.ref"), 1)).alias("e"))
    rate = (F.col("e") + 1) / (F.col("n") + F.pow(F.lit(10.0), F.col("q") / 10))
    return table.withColumn("new_q", F.least(F.lit(93), F.round(-10 * F.log10(rate))).cast("int"))


def recalibrated(sam_lines: DataFrame, errors: DataFrame) -> DataFrame:
    """``sam_lines`` with the quality characters replaced as ``errors`` says, all else unchanged."""
    letters = lambda name: F.array_join(F.transform("x", lambda e: F.char(e[name] + 33)), "")
    swaps = errors.groupBy("rg").agg(F.collect_list(F.struct("q", "new_q")).alias("x")).select(  # one entry for each quality score
        F.col("rg").alias("_rg"), letters("q").alias("_from"), letters("new_q").alias("_to"))
    f = F.split("line", "\t", -1)
    tag = F.try_element_at(F.filter(F.slice(f, F.lit(12), F.size(f)), lambda t: t.rlike("^RG:[^:]*:")), F.lit(1))
    record = ~F.col("line").startswith("@") & (F.size(f) >= 11) & (F.try_element_at(f, F.lit(11)) != "*")
    known = sam_lines.withColumn("_group", F.when(record, F.split(tag, ":", 3)[2]))
    qual = F.call_function("translate", F.try_element_at(f, F.lit(11)), F.col("_from"), F.col("_to"))
    line = F.concat_ws("\t", F.slice(f, 1, 10), qual, F.slice(f, F.lit(12), F.size(f)))
    return known.join(swaps, F.col("_group").eqNullSafe(F.col("_rg")), "left").select(
        "sam_id", "line_no", F.when(record & F.col("_from").isNotNull(), line).otherwise(F.col("line")).alias("line"))


def render_vcf(called: DataFrame, fasta: DataFrame) -> DataFrame:
    """VCF text of called variants in column ``value``, contigs in the order of the genome file."""
    contigs = fa.contig_headers(fasta).select("contig", "header_no").join(fa.contig_lengths(fasta), "contig")
    row = lambda group, contig, pos, alt, value: (F.lit(group).alias("_g"), contig.cast("long").alias("_c"), pos.cast("long").alias("_p"), alt.alias("_a"), value.alias("value"))
    zero, none = F.lit(0), F.lit("")
    head = called.sparkSession.range(1)
    parts = [
        head.select(*row(0, zero, zero, none, F.lit("##fileformat=VCFv4.3"))),
        contigs.select(*row(1, F.col("header_no"), zero, none, F.format_string("##contig=<ID=%s,length=%d>", "contig", "length"))),
        head.select(*row(2, zero, zero, none, F.lit('##INFO=<ID=DP,Number=1,Type=Integer,Description="Reads that count at the position">'))),
        head.select(*row(2, F.lit(1), zero, none, F.lit('##INFO=<ID=AF,Number=A,Type=Float,Description="Share of them with the other base">'))),
        head.select(*row(3, zero, zero, none, F.lit("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"))),
        called.join(contigs.select("contig", "header_no"), "contig").select(*row(4, F.col("header_no"), F.col("pos"), F.col("alt"), F.concat_ws(
            "\t", "contig", F.col("pos").cast("string"), F.lit("."), "ref", "alt", F.lit("."), F.lit("PASS"),
            F.concat(F.lit("DP="), F.col("depth").cast("string"), F.lit(";AF="), F.round("share", 4).cast("string")))))]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out.orderBy("_g", "_c", "_p", "_a").select("value")
