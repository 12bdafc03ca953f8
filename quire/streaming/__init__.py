"""Structured Streaming jobs: file and topic sources, exactly-once micro-batch sinks."""
