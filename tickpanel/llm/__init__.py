"""Operators for preparing text corpora: cleaning, deduplication, labelling, search and packing."""
