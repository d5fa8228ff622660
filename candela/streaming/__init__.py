"""Structured Streaming jobs over the candle landing log."""
