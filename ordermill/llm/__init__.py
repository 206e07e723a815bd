"""Operators that turn a crawl into training data: filters, deduplication, archives, shards and packing."""
