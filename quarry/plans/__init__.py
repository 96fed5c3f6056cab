"""Ready-made jobs over the platform's history tables and the school census.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the Parquet tables of one
folder (``<tables_dir>/<table>.parquet``) and composes operators from :mod:`quarry.operators`.
"""
