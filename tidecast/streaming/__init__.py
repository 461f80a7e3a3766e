"""Structured Streaming jobs for store-day records that arrive late or in batches."""
