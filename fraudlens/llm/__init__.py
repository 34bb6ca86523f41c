"""Operators that prepare text and vectors for training language models.

Each module holds one operator over a DataFrame with ``doc_id`` and ``text``
(or ``vec_id`` and ``embedding``) columns; ``queries`` applies them to stored
tables.  Common rules: a NULL text counts as an empty one, other input columns
are ignored whatever their names, and an empty table gives an empty result.
"""
