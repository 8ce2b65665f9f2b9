"""Readers for text, delimited and SequenceFile data, the Parquet dataset, and synthetic star data."""
