"""Predefined queries over a directory of recorded tables.

Every query is a function of ``(spark, data_dir)``. Queries expressible in plain SQL have a matching
constant with the DuckDB reference SQL, and the tests compare the two results.
"""
