"""Structured Streaming jobs over the daily feeds (file streams, foreachBatch, checkpoints)."""
