"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a
DataFrame; ``tables`` applies them to a folder of tables.
"""
