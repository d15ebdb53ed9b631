"""Micro-batch loading of landing extract files with Structured Streaming."""
