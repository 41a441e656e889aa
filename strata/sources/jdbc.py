"""Parallel reads from and batched writes to an operational database over JDBC.

A plain JDBC read is one query on one connection in one task. For a large
table the read is split on a numeric column into ``partitions`` ranges
between its lower and upper bound; each task runs its own range query.
When the bounds are not given they are fetched first with one small
``min``/``max`` query. A query result instead of a table is read by wrapping
the query as a derived table.

The database's JDBC driver must be on the classpath; none ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _source(table: str | None, query: str | None) -> str:
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    return table if table is not None else f"({query}) AS src"


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, partitions: int = 8,
              lower_bound: int | None = None, upper_bound: int | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or query result, split on ``partition_column`` when given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    source = _source(table, query)
    if partition_column is None:
        return spark.read.jdbc(url, source, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds_query = (f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                        f"FROM {source}) AS bounds")
        row = spark.read.jdbc(url, bounds_query, properties=props).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, source, properties=props)
        lower_bound, upper_bound = int(row["lo"]), int(row["hi"])
    return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound + 1, numPartitions=partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` with batched inserts; each task uses its own connection."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
