"""Preparing text and embedding corpora for model training, as Spark jobs."""
