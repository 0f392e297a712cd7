"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, the input is a *documents* DataFrame with `doc_id` and `text` columns.
Null text is treated as empty. Ids are passed through but never assumed to be non-null or unique, so
every input row is accounted for. Operators that add columns overwrite input columns of the same
name and pass all others through; the remaining operators ignore columns they don't need.
"""
