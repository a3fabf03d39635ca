"""Text corpus preparation for language model training: filtering, deduplication, tokenization and search.

Nothing else in the library depends on this package. See ``README.md`` in this directory for a guide.
"""
