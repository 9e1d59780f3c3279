"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented
otherwise, it preserves all input rows and columns and adds its output columns. An output column
overwrites an input column of the same name; all other columns are unchanged, regardless of name.
"""
