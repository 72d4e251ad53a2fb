"""Batch jobs, with one package per subject area.

A package's modules take and return DataFrames. Its ``queries`` module runs them on a directory of
raw tables, and ``queries_sql`` provides the equivalent DuckDB reference queries for the tests.
"""
