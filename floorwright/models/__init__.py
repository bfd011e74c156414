"""Statistical models of prices and fill rates. Each job is a function that takes ``(spark, data_dir)``."""
