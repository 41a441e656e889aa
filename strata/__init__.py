"""strata: bronze, silver and gold data layers built on Spark.

The package turns raw clinical extracts, an appointment database export and
two message topics (application logs and change capture) into analysis-ready
tables and reports. Everything is expressed with DataFrame and Spark SQL
primitives so Catalyst plans the work and executors run it in parallel.

Sub-packages:

* ``functions``  Column expressions (text cleaning, dates, lookups).
* ``operators``  Reusable DataFrame operators (dense keys, joins, quality
  rules, constraint checks, replication, sketches, trigram search).
* ``sources``    Reading and writing tables: Parquet folders, CSV, JDBC.
* ``plans``      The jobs themselves: clinical layers, appointment star
  schema, scaling and reconciliation, query-oriented layouts.
* ``streaming``  Structured Streaming jobs over the log and change topics.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
