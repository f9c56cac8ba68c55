"""Operators that prepare text corpora for language-model training.

Every operator is a function over DataFrames; the functions taking ``(spark, root)`` apply one
operator to the whole ``documents`` or ``pages`` table in the folder ``root``.
"""
