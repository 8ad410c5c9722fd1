"""Structured Streaming over the transaction feed: clean ingestion and continuously kept
monthly revenue and behavioral metrics."""
