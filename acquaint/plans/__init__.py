"""Reports, each defined as a query over the source tables for Spark to execute.

A ``*.duckdb.sql`` file alongside a report is its reference implementation in plain SQL, which is
not designed to scale. The tests compare the two results.
"""
