"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

A corpus is a table of documents with `doc_id` and `text`, plus `lang` or `source` for some operators. All
operators follow the same conventions: null text is treated as empty; text is never truncated; empty input
produces empty output; and extra columns, regardless of name, are ignored or passed through, unless an output
column of the same name overwrites them.
"""
