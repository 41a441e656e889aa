"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents; ``queries`` applies
them to a folder of tables. Nothing outside this subpackage imports it.
"""
