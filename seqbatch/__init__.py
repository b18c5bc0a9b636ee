"""Spark-native analytics for batches of genome-sequencing samples.

The package reads sample manifests, FASTQ read lines, file listings, upload
chunk events, sample mappings and fetched remote results as DataFrames and
offers composable operators over them: manifest validation, mate pairing and
batching, read counting and checksums, host read screening by shared k-mers,
upload chunk planning and progress (batch and Structured Streaming), and
result lookups for download requests.
"""

__version__ = "0.1.0"
