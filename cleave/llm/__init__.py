"""Training-corpus preparation: deduplication, quality, mixing, tokenizing and packing."""
