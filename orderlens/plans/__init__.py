"""Batch jobs, one package per subject area.

Each package's modules transform DataFrames. Its ``queries`` module runs them on the tables in a
data directory, and its ``.sql`` files define the expected results of those queries.
"""
