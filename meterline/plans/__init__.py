"""Named queries: functions of ``(spark, data_dir)`` that read a standard data directory.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant is a simple reference
implementation in DuckDB's dialect. The tests validate each query against its reference SQL.
"""
