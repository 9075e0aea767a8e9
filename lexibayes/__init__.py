"""lexibayes: document classification and inverted indexing as Spark DataFrame jobs.

The library reads a labelled corpus (one file per document, the label being the
file's parent directory), splits it reproducibly into training and test sets,
counts documents and terms, trains a count-based Naive Bayes classifier, scores
and evaluates it, and builds inverted indexes. Every step is a function from
DataFrames to DataFrames built from Spark's own operators, so Catalyst plans the
whole chain and the work scales with the cluster.
"""

__version__ = "0.1.0"
