"""Operators that prepare text, pages and embeddings as training data for language models.

Each module holds one operator with a general interface over DataFrames, and the query that
applies it to the standard tables.  Nothing else in the package imports this subpackage.
"""
