"""Predefined queries. Each takes a SparkSession and a folder of Parquet input tables.

Queries that write output use a new folder under `spark.checkpoint.dir` and return the data read
back from it. To keep the output, call the job in `depotflow.plans` or `depotflow.streaming` with
your own output folder.

Each module has a companion `_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
