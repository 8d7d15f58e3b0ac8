"""Readers and writers: CSV summaries and samples, Parquet stores, NPY array files."""
