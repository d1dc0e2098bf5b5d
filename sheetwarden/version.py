"""The package version, which is also printed on reports as the validator version."""

__version__ = "0.1.0"
