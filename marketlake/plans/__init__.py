"""Named queries: each takes `(spark, data_dir)` and runs one job or report on a data directory.

See `sources.datasets` for the input tables. Queries that write tables create a new lake in the
cluster's shared directory on every call. The `sql` directory holds a plain DuckDB SQL reference
implementation of each exact query, which the tests compare against. For approximate queries and
models, `sql/baselines` provides the exact baselines used to evaluate them.
"""
