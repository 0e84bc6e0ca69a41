"""Structured Streaming jobs that apply the batch logic to files as they arrive."""
