"""Operators that prepare training text at scale: deduplication, scoring, mixing and tokenisation.

Each module holds one operator (a function from DataFrame to DataFrame with its own options) and
the query that applies it to the `documents` or `embeddings` table of a folder.
"""
