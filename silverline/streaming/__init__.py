"""Incremental jobs on Structured Streaming: change feed, landed files, run monitor."""
