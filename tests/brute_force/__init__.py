"""Reference implementations that compute each query's expected output row by row in plain Python.

This package does not import the library under test. Each implementation takes a mapping of table
names to lists of row dicts and returns the expected rows as tuples.
"""
