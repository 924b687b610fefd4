"""Readers and writers: Parquet datasets, text files, the tracker database and the document index."""
