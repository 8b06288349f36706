"""Jobs: each composes operators into one report, extract or ingest.

Every job has a ``*_job(spark, tables_dir)`` entry that reads the lake's tables from
``tables_dir`` and returns its result as a DataFrame.
"""
