"""Ready-to-run jobs: each takes a session and an extract folder and returns a DataFrame.

Each job reads the extract tables it needs from ``root`` (``<root>/<table>.parquet``)
with declared types and returns a lazy result; nothing runs until the caller
writes, collects or counts it.  Where a job's result can be stated in plain
SQL, the module holds that SQL beside the job as a ``*_SQL`` constant,
written for DuckDB over views named like the extract tables; the tests
compare both.
"""
