"""Batch jobs and reports, one package per domain.

In each package, ``queries`` connects the other modules' ``DataFrame -> DataFrame`` transformations
to a directory of input tables. The ``.sql`` files are equivalent DuckDB queries used by the tests.
"""
