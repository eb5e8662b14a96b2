"""Text corpus preparation for LLM training: scanning, filtering, deduplication, mixing and sharding."""
