"""Operators: DataFrame-to-DataFrame transformations over reads, alignments and genomes."""
