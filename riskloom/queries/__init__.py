"""Built-in analyses and jobs over a data directory containing the standard tables.

Every query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run
a job write to a new directory under ``spark.checkpoint.dir``.
"""
