"""End-to-end jobs that run on a biobank folder.

Each job is a function that takes a Spark session, the folder and keyword options, and returns a
DataFrame. Jobs that write files accept ``out_dir``; if it is omitted, they create a new folder
under ``spark.checkpoint.dir`` and log the path. Each ``*_sql`` module computes the same results in
DuckDB SQL as an independent reference implementation.
"""
