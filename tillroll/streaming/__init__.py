"""Structured Streaming over the feed of line changes: validation, landing,
the keyed current state and feed metrics."""
