"""Entry points that run each control as ``query(spark, data_dir)`` with the default limits.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that run a job write under
``spark.checkpoint.dir`` and never modify ``data_dir``. Each module has a ``<module>_sql``
counterpart with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
