"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to a folder
of Parquet tables with the parameters used in production.
"""
