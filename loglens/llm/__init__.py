"""Preparing text corpora for language-model training.

Every module holds one operator with its own interface on DataFrames, and the job
``(spark, root)`` that applies it with production settings to a folder's whole table.
"""
