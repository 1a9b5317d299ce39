"""Operators that prepare a text corpus for training language models.

Each operator reads only its documented input columns, usually `doc_id` and `text`. Null text is
treated as empty. `queries` applies the operators to a directory of tables.
"""
