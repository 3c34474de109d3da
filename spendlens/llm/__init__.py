"""Preparing text collections for training language models.

Each module is one operator: a function from DataFrames to a DataFrame that
runs on whole tables.  ``jobs`` applies the operators to a folder holding
``documents`` and ``pages``.
"""
