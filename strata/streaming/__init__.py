"""Structured Streaming building blocks: topic sources, exactly-once sinks, log decoding and alert rules, change-capture unwrapping and state."""
