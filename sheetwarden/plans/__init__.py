"""Batch jobs: each reads its inputs, writes to an output directory and is safe to rerun."""
