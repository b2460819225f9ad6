"""Jobs: each function takes ``(spark, data_dir)``, reads the raw tables it
needs from ``data_dir`` and returns its result as a DataFrame.

Where plain SQL can state a job's result, the SQL sits beside the job as a
``*_SQL`` constant over views named after the tables; the tests run it in
DuckDB and compare.
"""
