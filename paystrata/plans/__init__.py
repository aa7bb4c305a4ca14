"""Batch jobs, organized by domain.

Each module has DataFrame transformations that contain the business logic, and job functions that
take ``(spark, data_dir)``, read the input tables, write any outputs and return the result.
A job that writes data takes an ``output`` location; by default it creates a new directory under
``spark.checkpoint.dir``.
"""
