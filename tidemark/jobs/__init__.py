"""Ready-made jobs over a landing folder; each takes ``(spark, data_dir)``."""
