"""termgrove: term weighting and keyword search over large text collections, on Spark.

The package computes per-document word counts, log-scaled term frequencies,
document frequencies, posting lists and a TF-IDF index from a file change feed or
any table with an id and a text column, and scores documents against one query or
a whole table of queries. Every operator is built from Spark's DataFrame functions.
"""

__version__ = "0.1.0"
