"""End-to-end jobs over named tables in a folder.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` (``<folder>/<table>.parquet``) and returns its result
without collecting it.
"""
