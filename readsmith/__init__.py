"""readsmith: quality trimming, QC and alignment of DNA sequencing reads on Spark.

Reads arrive as FASTQ text (or as a table of FASTQ lines); every operator here is a
plain function that takes and returns DataFrames or Columns, so Catalyst plans the
work and it runs unchanged from a laptop to a large cluster.  The library never
creates a SparkSession.
"""

__version__ = "0.1.0"
