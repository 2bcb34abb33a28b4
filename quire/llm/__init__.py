"""Operators that prepare large text corpora for language-model training.

Every operator takes and returns DataFrames; the functions of
``(spark, data_dir)`` at the end of each module apply one to a whole table.
Nothing outside this package imports it.
"""
