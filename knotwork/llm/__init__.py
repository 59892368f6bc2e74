"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this subpackage.
"""
