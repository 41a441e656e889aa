"""The jobs' DataFrame logic (clinical layers, appointment star schema, scaling and reconciliation, layouts), with DuckDB restatements of each query in the *_sql modules."""
