"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and the job that applies it
to the tables of a landing folder. Python code runs in Arrow batches inside
Spark tasks; Spark partitions, shuffles and joins the data.
"""
