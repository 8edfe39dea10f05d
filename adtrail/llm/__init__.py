"""Operators for preparing language-model training data: tokenizing, scoring, deduplicating
and packing a corpus of documents held in Spark DataFrames."""
