"""One function per named query, ``(spark, tables_dir) -> DataFrame``: read the
raw tables of ``tables_dir`` with declared schemas, run the plan, write what
the query stores under the session's shared folder, return the result."""
