"""Structured Streaming: running queries to completion, sinks and stateful processors."""
