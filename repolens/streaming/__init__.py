"""Incremental jobs on Structured Streaming: archive files merged batch by
batch, and documents loaded into the index with recorded progress."""
