"""Sources: the landed tables, manifest and mapping CSV files, FASTQ text,
file listings, landed JSON results and the chunk event stream."""
