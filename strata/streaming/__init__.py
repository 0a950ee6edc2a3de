"""Incremental maintenance of the warehouse layers under Structured Streaming."""
