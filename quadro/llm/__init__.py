"""Preparation of text corpora for training language models: deduplication,
extraction, filtering, mixing, sharding, tokenisation and packing."""
