"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Queries use the default `Options`. Those that wrap a job write to a scratch folder and return the
job's result. To persist outputs, call the job in `sheetwarden.plans` or `sheetwarden.streaming`.
"""
