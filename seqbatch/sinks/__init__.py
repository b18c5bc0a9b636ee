"""Sinks: manifest and mapping CSV files, gzip FASTQ, status text, JSON."""
