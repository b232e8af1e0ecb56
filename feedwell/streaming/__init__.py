"""Structured Streaming jobs. All retain late-arriving rows and resume from their checkpoints."""
