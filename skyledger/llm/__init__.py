"""Operators that prepare text, vectors and web pages as language-model training data.

Nothing else in the library imports this package.
"""
