"""One job per named query.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
that folder with their declared schemas, and returns a DataFrame. Jobs
that also write tables take an optional ``out_dir``; without it they write
below the session's ``spark.checkpoint.dir``.

Where a job's result can be stated in plain SQL, the module carries that
SQL as a constant ending in ``_SQL``. It runs in DuckDB over the same
tables registered as views and serves as an independent test.
"""
