"""Operators that prepare text for language-model training.

Each module holds one operator, the settings it takes and the query that
applies it to the ``documents`` table.  All of them read whole texts and
whole tables; what they cannot do in one task they split by key.
"""
