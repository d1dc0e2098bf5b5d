"""Spark ML models for prioritizing the files, tickets and records that need review."""
