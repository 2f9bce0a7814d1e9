"""Operators that turn a raw text corpus into training data for language models.

See `README.md` in this folder for details. Nothing else in the library imports this package.
"""
