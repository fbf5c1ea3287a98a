"""SAM text from alignment hits, for tools that read SAM."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readsmith.functions.dna import reverse_complement


def render_sam(best: DataFrame, records: DataFrame, contig_lengths: DataFrame) -> DataFrame:
    """SAM lines for best hits: ``file_id, read_idx, line``, header lines first (NULL keys).

    A read with several best placements gets one primary record and secondary
    records (flag 256) for the rest; MAPQ is 60 for a unique placement, else 0.
    """
    r = records.select("file_id", "read_idx", "name1", "seq", "phred")
    h = best.join(r, ["file_id", "read_idx"])
    rank = F.row_number().over(Window.partitionBy("file_id", "read_idx").orderBy("contig", "pos", "strand"))
    h = h.withColumn("_rank", rank)
    minus = F.col("strand") == "-"
    flag = F.when(minus, F.lit(16)).otherwise(F.lit(0)) + F.when(F.col("_rank") > 1, F.lit(256)).otherwise(F.lit(0))
    qname = F.split(F.regexp_replace("name1", "^@", ""), " ", 2).getItem(0)
    seq = F.when(minus, reverse_complement(F.upper("seq"))).otherwise(F.upper("seq"))
    qual = F.when(minus, F.reverse("phred")).otherwise(F.col("phred"))
    mapq = F.when(F.col("n_best") == 1, F.lit(60)).otherwise(F.lit(0))
    line = F.concat_ws("\t", qname, flag.cast("string"), "contig", F.col("pos").cast("string"), mapq.cast("string"),
                       F.concat(F.length("seq").cast("string"), F.lit("M")), F.lit("*"), F.lit("0"), F.lit("0"),
                       seq, qual, F.concat(F.lit("NM:i:"), F.col("mismatches").cast("string")))
    body = h.select("file_id", "read_idx", line.alias("line"))
    header = contig_lengths.select(
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("read_idx"),
        F.concat(F.lit("@SQ\tSN:"), F.col("contig"), F.lit("\tLN:"), F.col("length").cast("string")).alias("line"))
    hd = contig_lengths.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("read_idx"),
        F.lit("@HD\tVN:1.6\tSO:unsorted").alias("line"))
    return hd.unionByName(header).unionByName(body)


def render_pairs(pairs: DataFrame, contig_lengths: DataFrame) -> DataFrame:
    """SAM text in column ``value``, in order: a header that names every contig and lane, then two records for each pair.

    ``pairs`` holds ``run_id, lane, pair_id, seq1, phred1, seq2, phred2`` and the columns of ``best_placements``, null for
    pairs without a placement.  Qualities are taken as Phred+33.
    """
    lane = F.concat_ws(":", "run_id", "lane")
    tab = lambda *fields: F.concat_ws("\t", *[F.lit(f) if isinstance(f, str) else f for f in fields])
    is_placed = F.col("contig").isNotNull()

    def record(i: int, other: int):
        minus = is_placed & (F.col(f"strand{i}") == "-")
        strands = F.when(minus, 16).otherwise(0) + F.when(F.col(f"strand{other}") == "-", 32).otherwise(0)
        which = 64 if i == 1 else 128
        seq, phred = F.upper(f"seq{i}"), F.col(f"phred{i}")
        text = lambda c: F.when(c == "", "*").otherwise(c)
        of_placed = lambda value, otherwise: F.when(is_placed, value.cast("string")).otherwise(otherwise)
        return tab(
            F.col("pair_id"), of_placed(strands + (3 + which), str(13 + which)), of_placed(F.col("contig"), "*"), of_placed(F.col(f"pos{i}"), "0"), of_placed(F.lit(255), "0"),
            of_placed(F.concat(F.length(seq).cast("string"), F.lit("M")), "*"), of_placed(F.lit("="), "*"), of_placed(F.col(f"pos{other}"), "0"),
            of_placed(F.when(minus, -F.col("insert_size")).otherwise(F.col("insert_size")), "0"),
            text(F.when(minus, reverse_complement(seq)).otherwise(seq)), text(F.when(minus, F.reverse(phred)).otherwise(phred)),
            F.concat(F.lit("RG:Z:"), lane), F.when(is_placed, F.concat(F.lit("NM:i:"), F.col(f"mismatches{i}").cast("string"))))

    def part(df: DataFrame, order: int, key, value):
        return df.select(F.lit(order).alias("_part"), key.cast("string").alias("_key"), F.lit(0).alias("_mate"), value.alias("value"))

    head = part(pairs.sparkSession.range(1), 0, F.lit(""), F.lit("@HD\tVN:1.6\tSO:unsorted\tGO:query"))
    contigs = part(contig_lengths, 1, F.col("contig"), tab("@SQ", F.concat(F.lit("SN:"), "contig"), F.concat(F.lit("LN:"), F.col("length").cast("string"))))
    lanes = part(pairs.select("run_id", "lane").distinct(), 2, lane, tab("@RG", F.concat(F.lit("ID:"), lane)))
    body = pairs.select(F.lit(3).alias("_part"), F.concat_ws(":", "run_id", "lane", "pair_id").alias("_key"), F.posexplode(F.array(record(1, 2), record(2, 1))).alias("_mate", "value"))
    return head.unionByName(contigs).unionByName(lanes).unionByName(body).orderBy("_part", "_key", "_mate").select("value")


def render_realigned(reads: DataFrame, contig_lengths: DataFrame) -> DataFrame:
    """SAM text in column ``value``, in order: a header that names every contig, then every read, placed or not.

    ``reads`` holds FASTQ fields and ``mate`` beside the columns of ``best_gapped``, null for reads without a place.
    """
    is_placed, minus = F.col("contig").isNotNull(), F.coalesce(F.col("strand") == "-", F.lit(False))
    name = F.regexp_replace(F.substring("name1", 2, 1 << 30), "/[12]$", "")
    mate = F.when(F.col("mate") == 1, 65).when(F.col("mate") == 2, 129).otherwise(0)
    flag = mate + F.when(minus, 16).when(is_placed, 0).otherwise(4)
    text = lambda forward, backward: F.when(F.col("seq") == "", "*").when(minus, backward).otherwise(forward)
    line = F.concat_ws(
        "\t", name, flag.cast("string"), F.coalesce("contig", F.lit("*")), F.coalesce(F.col("pos"), F.lit(0)).cast("string"), F.when(is_placed, "255").otherwise("0"),
        F.coalesce("cigar", F.lit("*")), F.lit("*"), F.lit("0"), F.lit("0"), text(F.col("seq"), reverse_complement(F.upper("seq"))), text(F.col("phred"), F.reverse("phred")),
        F.when(is_placed, F.concat(F.lit("NM:i:"), F.col("edits").cast("string"))))
    body = reads.select(F.lit(2).alias("_part"), F.col("sam_id").cast("string").alias("_key"), F.col("line_no").alias("_no"), line.alias("value"))
    contigs = contig_lengths.select(F.lit(1).alias("_part"), F.col("contig").alias("_key"), F.lit(0).cast("long").alias("_no"),
                                    F.concat(F.lit("@SQ\tSN:"), "contig", F.lit("\tLN:"), F.col("length").cast("string")).alias("value"))
    head = reads.sparkSession.range(1).select(F.lit(0).alias("_part"), F.lit("").alias("_key"), F.col("id").alias("_no"), F.lit("@HD\tVN:1.6\tSO:unsorted").alias("value"))
    return head.unionByName(contigs).unionByName(body).orderBy("_part", "_key", "_no").select("value")
