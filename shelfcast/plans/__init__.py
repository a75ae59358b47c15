"""Jobs and reports. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write also take ``out_dir``, the output directory for their tables and models. Jobs that
share an ``out_dir`` reuse each other's output. If it is omitted, the job runs from scratch in a new
directory under ``spark.checkpoint.dir``.

Each ``<module>_sql`` holds DuckDB reference queries that the tests use to verify the exact results
of ``<module>``.
"""
