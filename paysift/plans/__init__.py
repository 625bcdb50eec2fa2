"""Ready-to-run jobs over a folder of tables: each takes ``(spark, data_dir)``
and returns the result DataFrame."""
