"""Preparing text corpora for training language models.

One module per operator; each takes DataFrames, names its columns as
arguments, and works on whole texts of any number of rows. `jobs` applies the
operators to one folder of tables.
"""
