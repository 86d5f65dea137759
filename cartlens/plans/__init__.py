"""The named jobs.  Each public job takes ``(spark, data_dir)``, reads the raw
tables it needs from ``data_dir`` and returns its result as a DataFrame.

Jobs whose result can be stated in SQL carry that SQL beside them (DuckDB
dialect, over views named after the raw tables); the tests run both and
compare.
"""
