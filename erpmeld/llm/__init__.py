"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, runs on tables of any size and
stands in a module of its own; :mod:`erpmeld.llm.queries` applies them to a
folder of corpus tables.  Nothing outside this package imports it.
"""
