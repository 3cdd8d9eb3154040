"""Pipelines that transform raw web server logs into enriched requests and visitor reports."""
