"""Jobs that chain the operators and store their tables, and experiments over the classifier."""
