"""Structured Streaming jobs: landed documents and run requests as streams."""
