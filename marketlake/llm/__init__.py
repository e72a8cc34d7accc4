"""Operators that turn a corpus of documents into training data: scoring, deduplication, mixing, packing, scans.

Each module holds one operator with a general interface. ``jobs`` applies them, with production parameters, to a
folder of Parquet tables. Tables that an operator has to fix between two steps go to the shared folder that the
cluster names in ``spark.checkpoint.dir``.
"""
