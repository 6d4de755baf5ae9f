"""Corpus preparation for language model training: extraction, filtering, deduplication, counting and mixing.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Those named ``with_...`` preserve all
rows and columns and add new columns, overwriting any input column of the same name.
"""
