"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Those that add
columns overwrite input columns with the same names and preserve all others, regardless of name.
Nothing else in the library depends on this package.
"""
