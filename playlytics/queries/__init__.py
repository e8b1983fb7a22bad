"""Entry points for all analyses and jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds a snapshot.

Queries that write output use a scratch directory and return the data read back from it. Where the
result can be expressed in plain SQL, a ``<NAME>_SQL`` constant next to the query holds the DuckDB
reference query, and the tests compare the two.
"""
