"""Ready-to-run jobs: each takes ``(spark, root)``, reads the tables stored
under ``root`` and returns the result as a DataFrame."""
