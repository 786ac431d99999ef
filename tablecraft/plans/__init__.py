"""Named jobs over the project's tables.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns a
DataFrame; jobs that store data also write it. Where plain SQL can state a
job's result, the module keeps that SQL beside the job as a constant named
after what it computes; the tests run it in DuckDB over the same tables.
"""
