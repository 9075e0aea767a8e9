"""DataFrame operators: tokenizers, counts, the split, the classifier, evaluation and the index."""
