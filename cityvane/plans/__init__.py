"""Named queries over a directory of Parquet tables. Each query is a function taking ``(spark, data_dir)``.

Queries that can be expressed in SQL are accompanied by an equivalent DuckDB statement. The
statement is an independent reference implementation, and the tests compare the two results.
"""
