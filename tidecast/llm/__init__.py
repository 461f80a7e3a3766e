"""Operators that prepare a text corpus for training language models.

Each module holds one operator. Operators take and return Spark DataFrames, find the
text in a column named by an argument, and leave further columns alone. Modules also
hold a job ``(spark, data_dir) -> DataFrame`` that runs the operator over the whole
``documents`` table.
"""
