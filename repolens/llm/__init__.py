"""Preparation of training corpora: quality and toxicity scores, language
identification, deduplication, tokenization, packing and vector search."""
