"""Operators for preparing language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames, and a
job of ``(spark, tables_dir)`` that applies it to a whole table.
"""
