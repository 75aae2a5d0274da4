"""Incremental versions of the cleaning job and its views with Structured Streaming."""
