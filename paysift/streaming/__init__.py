"""Structured Streaming: topic ingestion, the stateful scorer, live counters
and the exactly-once sink."""
