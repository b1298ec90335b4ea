"""End-to-end batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns its result. Jobs that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
