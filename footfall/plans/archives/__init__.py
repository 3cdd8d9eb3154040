"""Ingest compressed archives listed in published manifests from a mirror into Parquet."""
