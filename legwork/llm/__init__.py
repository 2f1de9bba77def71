"""Operators that prepare a text corpus for training language models.

Nothing else in legwork imports this package. See :mod:`legwork.llm.documents` for how all operators
handle edge cases, and :mod:`legwork.llm.queries` for examples of running each one on a data directory.
"""
