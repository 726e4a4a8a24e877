"""Structured Streaming jobs that keep report tables current as rows arrive,
with exactly-once results across restarts."""
