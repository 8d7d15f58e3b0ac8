"""Structured Streaming jobs: live monitors and incremental merges of arriving rows."""
