"""Energy analytics for CI/CD jobs on Spark.

The package turns landed CSV exports of job, component and pipeline energy
measurements into validated tables, reporting views, curated analysis
tables, features, models and deferral-policy evaluations.  Every operator is
a function from DataFrames to a lazy DataFrame; the ``plans`` package binds
operators to a folder of Parquet tables.
"""

__all__ = ["session"]
