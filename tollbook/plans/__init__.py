"""Batch jobs. Each operates on DataFrames and has an entry point taking ``(spark, data_dir)``."""
