"""Operators that prepare text and embeddings as training data. Nothing else in the library depends on them."""
