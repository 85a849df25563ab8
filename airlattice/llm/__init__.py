"""Prepare text for training language models: scan, clean, deduplicate, search, format and mix.

Operators that process one text at a time return their input with additional columns. An existing
column with the same name as an output column is replaced; all others pass through unchanged.
"""
