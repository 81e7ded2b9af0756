"""Batch jobs.

Each module implements its logic as DataFrame transformations and has an entry point
`job(spark, data_dir, ...)` that reads the source tables from a directory and returns the result.
Jobs that write output take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A `.sql` file next to a job holds a reference implementation in plain DuckDB
SQL, and the tests compare the two.
"""
