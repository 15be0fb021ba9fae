"""Structured Streaming jobs: checkpointed file or topic streams with
event-time watermarks, append-mode windows and stateful upserts."""
