"""Predefined batch jobs.

Each job is called as ``job(spark, data_dir)``, reads its input tables from that directory and returns a DataFrame.
Jobs that write tables also take an ``output_dir``, which defaults to a temporary location. The ``sql``
directory holds independent DuckDB reference queries, whose exact results the tests compare with the job output.
"""
