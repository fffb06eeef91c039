"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory stores the tables of ``tallyloom.schemas`` as ``<name>.parquet`` and is treated
as read-only. Queries that publish data write to a scratch directory and read the result back.

The ``<QUERY>_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL. It
shares no code with the Spark version, and the tests compare the two. SQL cannot read workbooks, so
queries that do define ``<QUERY>_DECODED_SQL``, which assumes ``sheet_rows`` holds the decoded rows.
"""
