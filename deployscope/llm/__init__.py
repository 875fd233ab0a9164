"""Operators that clean, deduplicate, mix, tokenize and score text corpora."""
