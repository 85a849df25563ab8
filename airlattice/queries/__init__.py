"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a dataset directory (see ``airlattice.sources.dataset``) and is never modified.
Queries that run a job do so in a new scratch workspace and return the data it wrote. Companion
``*_sql`` modules provide the equivalent DuckDB SQL, which the tests use as a reference.
"""
