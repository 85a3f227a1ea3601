"""Spark jobs, grouped by subject area.

Each job is a DataFrame transformation paired with an entry point that takes `(spark, data_dir)` and runs it on
the tables in that directory. Jobs that write also take `output`, which defaults to a new shared working directory.
Each package's `sql` module holds the DuckDB reference queries that the tests compare job results against.
"""
