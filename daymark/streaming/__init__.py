"""Structured Streaming jobs that incrementally update tables as shards, rows and scores arrive."""
