"""Readers and writers: raw feeds (Parquet or CSV), the run-snapshot store and the
adapter that derives the three feeds from order tables."""
