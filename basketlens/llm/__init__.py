"""Training-data preparation: filtering, deduplication, scoring and packing of text documents."""
