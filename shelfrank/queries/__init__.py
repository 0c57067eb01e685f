"""Predefined queries with the default parameters.

Each takes a Spark session and a folder of input tables and returns a DataFrame. Queries that store results
write them under ``output`` if given, or to a new folder under ``spark.checkpoint.dir``. Where a result can be
expressed in SQL, the sibling module ``<name>_sql`` holds a DuckDB reference query that the tests compare against.
"""
