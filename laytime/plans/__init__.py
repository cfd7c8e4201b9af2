"""Spark jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that also write files take an ``output_dir`` and write named tables under it, overwriting
those from earlier runs. If it is omitted, they use a new directory under ``spark.checkpoint.dir``.

A job module's companion ``<module>_sql`` is its reference implementation in plain DuckDB SQL. The tests
compare their results.
"""
