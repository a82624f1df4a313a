"""Batch and streaming text and link analytics on Spark DataFrames.

Word counts, dictionary segmentation, TF-IDF, PageRank and storage-tree
reports, each written as plain functions from DataFrames to DataFrames so
that Catalyst plans the work and the cluster spreads it.
"""

__version__ = "0.1.0"
