"""Operators that turn raw pages and documents into training data for language models.

Unless documented otherwise, operators take DataFrames with an integer `doc_id` and a `text` column.
Additional columns may have any name, but are overwritten if they collide with an output column.
Empty input produces empty output.
"""
