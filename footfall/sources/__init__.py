"""Readers and writers for raw input files and output tables."""
