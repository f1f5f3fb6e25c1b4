"""Whole jobs over a folder of tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Jobs that write
(the climate ETL, sinks, upserts, models) put their outputs under the
session's shared checkpoint folder.
"""
