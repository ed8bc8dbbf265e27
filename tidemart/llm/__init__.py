"""Operators that prepare text corpora, conversations and vectors for training language models.

Each module holds one operator on DataFrames and a ``*_query(spark, data_dir)``
function that applies it to the tables in ``data_dir``. Nothing outside this
subpackage imports it.
"""
