"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame and a
job function ``(spark, tables_dir)`` that applies it to a whole table.
Nothing else in the package imports this one.
"""
