"""Streaming jobs that process all available data in a data directory."""
