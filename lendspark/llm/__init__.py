"""Operators for preparing language-model training data, from raw documents to packed token sequences."""
