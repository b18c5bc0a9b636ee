"""Jobs: each reads the tables of a collection folder and returns one
result DataFrame (``job(spark, folder)``).  Reference SQL kept beside a job
states the same result for DuckDB over the same tables."""
