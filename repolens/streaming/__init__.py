"""Structured Streaming jobs: flatten, land, republish and keep running state."""
