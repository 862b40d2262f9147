"""Operators that prepare a text corpus for training language models.

They build on :mod:`tillbook.cluster`. Nothing else in the library depends on them.
"""
