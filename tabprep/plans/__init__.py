"""End-to-end jobs over a folder of Parquet tables.

Each job is a function of ``(spark, folder)`` that reads the tables it needs
from ``folder`` and returns its result as a DataFrame.
"""
