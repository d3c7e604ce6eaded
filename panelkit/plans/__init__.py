"""Reports over the panels and the observation log.

Every report is a function ``(spark, tables_dir, **options) -> DataFrame``
that reads the tables it needs from ``tables_dir`` (``<name>.parquet``).
Reports that must leave files behind take ``output_dir`` and default to a
folder under the session's ``spark.checkpoint.dir``.
"""
