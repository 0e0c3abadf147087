"""Training-data operators: filtering, deduplication, scoring, search, mixing and packing of text."""
