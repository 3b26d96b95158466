"""Prepare a text corpus for language-model training: identify, score, deduplicate and mix it.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, they return one
row per input row, with the input columns followed by the result columns. A result column replaces
an input column of the same name, and no other input columns are inspected.
"""
