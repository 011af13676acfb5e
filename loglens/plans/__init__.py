"""Runnable jobs.

Every job is a function ``job(spark, root)`` that reads the input tables from
the folder ``root`` (``<root>/<table>.parquet``) and returns a lazy DataFrame.
Jobs that write output put it below the session's shared checkpoint folder
(see ``loglens.plans.workspace``).
"""
