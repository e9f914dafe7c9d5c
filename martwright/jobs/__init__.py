"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` under their declared schemas and returns a DataFrame."""
