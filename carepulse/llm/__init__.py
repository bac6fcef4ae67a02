"""Operators that prepare text, web pages and embeddings for language-model training."""
