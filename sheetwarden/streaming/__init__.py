"""Structured Streaming jobs. All of them keep late rows and resume from checkpoints."""
