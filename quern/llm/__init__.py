"""Preparing text corpora for training language models.

Each module holds one operation over DataFrames of documents; :mod:`quern.llm.jobs`
applies them to the tables of a base folder.
"""
