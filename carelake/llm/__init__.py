"""Operators that prepare a text corpus for training language models.

Every operator is a function from DataFrames to DataFrames; beside it stands a
query of ``(spark, data_dir)`` that applies it to the whole table it is meant for.
"""
