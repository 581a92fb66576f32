"""Text corpus preparation for language model training: filtering, deduplication, counting and packing.

A *documents* table has `doc_id` and `text` columns; other columns are passed through. A column added by an
operator overwrites any input column with the same name.
"""
