"""Structured Streaming over the chunk event stream."""
