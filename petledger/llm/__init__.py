"""Preparing a text corpus for training: filters, near-duplicates, fingerprints, tokens, packing and shards."""
