"""Readers and writers for tables, queues and files."""
