"""wordweave: text indexing and term clustering as Spark DataFrame jobs.

The library reads a corpus (a change log of landed files plus their lines, a folder of
text files, or a documents table), turns it into an inverted index of stemmed,
stop-word-filtered terms, and clusters the terms with reproducible cosine k-means over
their document vectors.  Every step is a DataFrame transformation so that Catalyst plans
it and the work spreads over the cluster.
"""

__all__ = ["session"]
