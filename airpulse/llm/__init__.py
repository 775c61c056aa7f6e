"""Corpus operators for preparing text to train language models, written as Spark jobs."""
