"""Operators that prepare text for language-model training: filtering, deduplication and mixing of documents.

Each module holds one operator over a DataFrame of documents or pages; ``queries`` applies them to
the tables of a data folder.  Nothing else in the library imports this subpackage.
"""
