"""Operators for preparing language-model training text, one module per operator.

Each operator takes a DataFrame with a text column and keeps the columns it was
given; a result column replaces an input column of the same name. Null texts
count as empty unless a module says otherwise.
"""
