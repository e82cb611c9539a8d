"""Operators that prepare text corpora for training language models.

Every module holds one operator with its own general interface and a job over
the tables of a data folder. Nothing else in the package imports this one.
"""
