"""Structured Streaming jobs that update tables as files land, matching the batch jobs' results."""
