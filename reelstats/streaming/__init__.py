"""Structured Streaming jobs: read relayed change messages, merge them into the
stored tables batch by batch, and relay the change log as messages."""
