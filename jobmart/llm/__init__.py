"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames; :mod:`jobmart.llm.queries`
applies them with production settings to a folder of corpus tables. Nothing
else in the library imports this package. Executors import it too, so install
the library on the cluster or pass it with ``--py-files``.
"""
