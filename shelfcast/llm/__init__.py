"""Operators that prepare text for training language models.

Each module holds one operator: a general function on a DataFrame, and the job
of the same purpose, a function of (spark, data_dir) that applies it to the
tables of a folder.
"""
