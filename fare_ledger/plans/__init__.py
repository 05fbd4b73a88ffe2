"""Predefined queries: ``(spark, data_dir) -> DataFrame`` functions in each subpackage's ``queries``.

``data_dir`` contains the input tables. Other parameters are keyword arguments with defaults from
:mod:`fare_ledger.plans.defaults`. Queries that write output take ``out_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``. The ``.sql`` files next to the queries contain
equivalent DuckDB SQL, and the tests compare the results of the two.
"""
