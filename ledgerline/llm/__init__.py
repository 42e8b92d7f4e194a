"""Operators that prepare text corpora for language-model training.

Each module is one operator: a function from a DataFrame to a DataFrame. They take the
names of the id and text columns as arguments, read no other columns, and so work on
tables with extra columns of any name.
"""
