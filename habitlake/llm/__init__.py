"""Text-corpus operators: filtering, deduplication, extraction, tokenising and packing of training data."""
