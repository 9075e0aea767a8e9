"""Readers and writers: the raw corpus scan, packed corpora, text exports and stored tables."""
