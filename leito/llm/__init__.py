"""Operators that prepare text corpora for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its
own parameters; :mod:`leito.llm.queries` applies them to the named tables of a
data folder. Nothing outside this subpackage imports it.
"""
