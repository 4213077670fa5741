"""Operators that turn a crawl into training data: filtering, deduplication, mixing, tokenisation, search.

Every operator takes DataFrames and column names and returns a DataFrame. :mod:`tidemark.llm.jobs`
applies them to the tables of a data folder with production settings.
"""
