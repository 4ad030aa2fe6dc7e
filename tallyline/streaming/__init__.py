"""Structured Streaming jobs. Each commits one run to a store per micro-batch."""
