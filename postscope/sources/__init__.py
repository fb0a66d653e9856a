"""Readers and writers: Parquet tables, quoted CSV exports, partitioned corpora and the evaluation report."""
