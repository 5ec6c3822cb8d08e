"""Text preprocessing for language model training: filtering, deduplication, search, counting and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Other columns never affect the results, regardless of their names.
"""
