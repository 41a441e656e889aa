"""Reading and writing tables: Parquet warehouses with versioned writes, CSV in and out, JDBC, table operations."""
