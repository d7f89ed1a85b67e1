"""Preparing text corpora for language-model training: mixing, near-duplicate
removal, licence and quality scans, language labels, chat formatting, token
counts, packing and exact vector search."""
