"""Operators that prepare web text and vectors for language-model training."""
