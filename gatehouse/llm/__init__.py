"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out) and the query that
applies it to the ``documents`` table of a folder of Parquet tables.  Nothing
outside this subpackage imports it.
"""
