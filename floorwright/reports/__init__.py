"""Read-only reports on floors, percentile files and traffic. Each is a function of ``(spark, data_dir)``."""
