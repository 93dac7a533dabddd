"""Text corpus preparation for LLM training: filtering, deduplication, counting, search, packing and sharding.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that return input rows pass any
other columns through. An output column replaces an input column of the same name.
"""
