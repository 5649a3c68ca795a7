"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Each row is a separate document regardless of its ``doc_id``, and null text is treated as empty.
Per-document operators add their columns to the input without a shuffle. The two cross-document
operators, ``repeats`` and ``jaccard_join``, shuffle fingerprints first and fetch
the text only for candidate matches.
"""
