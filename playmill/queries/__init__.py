"""Named queries over a directory of tables. Every query is a function of ``(spark, data_dir)``.

Queries for persisted datasets run the corresponding job, write to a scratch directory and return the output.
The ``*_sql`` modules provide equivalent DuckDB SQL for cross-checking the results.
"""
