"""The input tables of a workload folder, loaded lazily by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from readsmith.sources.fastq_lines import parse_fastq_lines
from readsmith.tables import read_table


class Inputs:
    """Tables of one folder: ``fastq_lines``, ``fastq_files``, ``seq_runs``, ``ref_fasta``, ``sam_lines``, ``adapters``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def lines(self) -> DataFrame:
        return self.table("fastq_lines")

    @property
    def files(self) -> DataFrame:
        return self.table("fastq_files")

    @property
    def runs(self) -> DataFrame:
        return self.table("seq_runs")

    @property
    def fasta(self) -> DataFrame:
        return self.table("ref_fasta")

    @property
    def sam(self) -> DataFrame:
        return self.table("sam_lines")

    @property
    def adapters(self) -> DataFrame:
        return self.table("adapters")

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_fastq_lines(self.lines)

    @property
    def records(self) -> DataFrame:
        """Valid records: ``file_id, read_idx, name1, seq, name2, phred``."""
        return self.parsed.where("valid").drop("valid", "reason")
