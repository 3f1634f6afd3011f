"""Pipeline entry points. Each reads its tables from `data_dir` and returns a DataFrame.

`data_dir` contains `<table>.parquet` files or directories, or is itself a warehouse. Entry points
that write also accept `warehouse_dir`, which defaults to a new warehouse under
`spark.checkpoint.dir`. The `sql/` directory contains equivalent SQL queries, which the
tests run on DuckDB to verify the results.
"""
