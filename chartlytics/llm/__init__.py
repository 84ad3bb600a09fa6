"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface and a thin job
``(spark, folder) -> DataFrame`` that applies it to a folder of Parquet tables.
Nothing else in the library imports this subpackage.
"""
