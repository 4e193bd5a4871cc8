"""Structured Streaming: ticker state, event dedup and match upserts with checkpointed state."""
