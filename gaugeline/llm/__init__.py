"""Operators that turn a corpus of documents into training data for language models.

A document table has an integer `doc_id` and a string `text`. Row-level operators are column functions, so they
leave all other columns unchanged. Cross-document operators read only these two columns. The rest of the library
does not depend on this package.
"""
