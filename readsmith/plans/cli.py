"""Command-line entry for the trimming jobs (for ``spark-submit`` or ``python -m``).

    python -m readsmith.plans.cli INPUT OUTPUT              # the original job (compat)
    python -m readsmith.plans.cli --standard INPUT OUTPUT   # valid FASTQ, with quarantine
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from readsmith.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Trim FASTQ reads at the first bad quality score.")
    parser.add_argument("input", help="FASTQ file, folder or glob (gzip allowed)")
    parser.add_argument("output", help="output folder; must not exist")
    parser.add_argument("--standard", action="store_true", help="cut bases and qualities together, write valid FASTQ")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("readsmith-trim").getOrCreate()
    if args.standard:
        jobs.trim_fastq_job_standard(spark, args.input, args.output, args.output.rstrip("/") + "-quarantine")
    else:
        jobs.trim_fastq_job(spark, args.input, args.output)


if __name__ == "__main__":
    main()
