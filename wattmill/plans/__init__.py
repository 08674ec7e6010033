"""Named queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the operators, jobs, streams and models on the input tables in ``data_dir`` with the default
rules. A query that persists tables, files or models writes them to a new directory under
``spark.checkpoint.dir``; to set the output location, pass ``folder`` or call the underlying job directly.

Where a query can be expressed in SQL, ``sql/<query>.sql`` provides an independent DuckDB reference implementation.
"""
