"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface;
:mod:`trellis.llm.queries` applies them to stored tables.
"""
