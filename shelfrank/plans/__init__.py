"""Whole jobs: each reads named tables from a folder and runs the operators.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the shop's
tables as ``<name>.parquet``, and returns its result as a DataFrame.  Jobs
that publish tables write them under the session's shared checkpoint folder.
"""
