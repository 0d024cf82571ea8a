"""Structured Streaming jobs: export upserts and page harvesting."""
