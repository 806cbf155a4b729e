"""Continuous jobs on Structured Streaming: message capture, record ingest
with quarantine, and the per-minute metric counts feeding the store."""
