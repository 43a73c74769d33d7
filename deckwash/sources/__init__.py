"""Readers and writers for CSV (single dialect), JSON, Parquet and incrementally updated tables."""
