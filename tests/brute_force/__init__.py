"""Reference implementations that compute each query's expected result row by row in plain Python.

Nothing here uses Spark or the library. A function named after a query yields that query's rows as
tuples, omitting columns whose exact content is unspecified.
"""
