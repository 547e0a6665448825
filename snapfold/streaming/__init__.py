"""Structured Streaming jobs over landed files: ticks, fan-out, snapshot staging and history, audits."""
