"""Operators that prepare text, vectors and web pages as training data for language models.

Each module holds one operator with a general interface and one query function of
``(spark, data_dir)`` that applies it to a whole table.
"""
