"""Training-data operators: filters, deduplication, search, mixing and packing."""
