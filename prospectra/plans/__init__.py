"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a job can be
expressed in SQL, ``sql/<job>.sql`` holds an equivalent DuckDB query, and the tests compare the two results.
"""
