"""Named end-to-end jobs.

Each job is a function ``job(spark, data_dir, **params)`` that reads the
tables of ``data_dir`` (``<name>.parquet`` per table), writes whatever the
job is meant to leave behind (staged tables, models, run records, exports)
under the session's work folder, and returns its result as a DataFrame.
Beside some jobs lies a ``<job>.sql`` file: the same result stated in plain
SQL over the source tables, used by the test suite as an independent check.
"""
