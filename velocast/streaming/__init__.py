"""Structured Streaming jobs: the snapshot feed, observation lines and calendar pages as they arrive."""
