"""Preparation of text corpora for training language models: filtering, deduplication, scrubbing and mixing."""
