"""Sources and sinks: FASTQ lines and text files, FASTA, SAM, Parquet snapshots."""
