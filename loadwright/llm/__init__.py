"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Nothing else
in the library depends on this package.
"""
