"""Operators that prepare text corpora, embeddings and conversations for language-model training."""
