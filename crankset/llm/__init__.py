"""Operators that prepare text and embeddings for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies each of them to the tables of a data folder.
"""
