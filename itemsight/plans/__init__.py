"""End-to-end jobs.  Each job reads the tables of one folder (``folder``)
and returns a DataFrame; parameters default to the cohort studies' values.

Next to most jobs is a SQL text (``*_SQL``) that states the same result over
views named after the tables; the test suite runs it in DuckDB and compares.
"""
