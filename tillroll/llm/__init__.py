"""Preparation of text corpora for language-model training.

Every module holds one operation on plain DataFrames of documents, pages or
conversations; ``jobs`` applies them to named Parquet tables.
"""
