"""Operators that clean, filter and pack text corpora for model training."""
