"""Operators that turn a corpus of documents or conversations into language-model training data.

Document tables need `doc_id` (long) and `text`; some operators also require `lang` or `source`.
There are no other constraints: ids may be null or duplicated, and extra columns are allowed.
"""
