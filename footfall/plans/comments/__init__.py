"""The comment dataset: ingestion, maintenance and activity reports."""
