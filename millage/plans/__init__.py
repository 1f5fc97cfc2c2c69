"""Spark jobs, grouped by domain.

Each module defines DataFrame transformations, followed by the jobs that apply them to a directory
of source tables. A job is a function of ``(spark, data_dir)`` with optional parameters. If a job can
be expressed in plain SQL, its reference query is stored next to it in a file named after the job.
"""
