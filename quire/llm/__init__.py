"""Training-data operators: deduplication, sharding, mixing, packing, archives, language and similarity search."""
