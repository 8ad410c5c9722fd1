"""Preparing text corpora for language-model training: filter, deduplicate, mix and shard."""
