"""Structured Streaming counterparts of the batch features, with fault-tolerant sinks."""
