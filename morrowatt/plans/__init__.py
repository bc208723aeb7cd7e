"""Prebuilt jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` plus options, and returns its main result. Jobs with an
``output_dir`` also write their tables and reports there. Each module has a companion ``<module>_sql``
with equivalent DuckDB queries wherever SQL can express the logic, and the tests compare the two.
"""
