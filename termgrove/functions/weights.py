"""Column expressions for term weights.

* ``tf  = 1 + log10(term_count)``: log-scaled term frequency, at least 1.
* ``idf = log10(1 + N / doc_freq)``: real division, so a term found in every
  document gets ``log10(2)``, never 0.
* ``tfidf = tf * idf``: no length normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_tf(term_count: Column) -> Column:
    """Log-scaled term frequency of a raw count."""
    return F.lit(1.0) + F.log10(term_count.cast("double"))


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """Inverse document frequency from the corpus size and a term's document frequency."""
    return F.log10(F.lit(1.0) + n_docs.cast("double") / doc_freq.cast("double"))
