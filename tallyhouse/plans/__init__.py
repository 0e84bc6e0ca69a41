"""Business analytics pipelines, one package per domain.

In each package, ``jobs`` contains the entry points. They take a SparkSession and a data directory,
read the input tables, write the job's outputs and return its main result. The other modules
implement the logic as DataFrame transformations, and ``sql/`` contains equivalent plain SQL
queries that the tests use as a reference for the jobs.
"""
