"""Operators that turn a text corpus into language-model training data.

Nothing else in the library depends on this package.
"""
