"""Preparation of text and embeddings for training language models.

Every operator takes a DataFrame and returns one; nothing else in the library
imports this package. Corpus-wide work (counts, candidate search, joins) is done
by Spark's shuffles; Arrow batches are handled with numpy inside tasks.
"""
