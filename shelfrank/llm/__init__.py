"""Operators that turn raw text corpora into training data for language models.

They operate on DataFrames and process texts without truncation. Nothing else in the library depends on this package.
"""
