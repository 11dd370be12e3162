"""Text corpus preprocessing for language model training. Nothing else in the library depends on it.

Documents have an integer `doc_id` and a `text` column. Throughout this package, a word is a
sequence of characters other than ASCII whitespace, and null text is treated as an empty string.
"""
