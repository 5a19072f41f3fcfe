"""Preparing text corpora for language-model training.

One module per operation. Each has an operator on DataFrames, and a job that
applies it to the tables of a data folder.
"""
