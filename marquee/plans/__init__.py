"""The catalog's reports and jobs, each a lazy DataFrame transform.

Every module holds transforms over DataFrames plus a ``*_job(spark, root)``
entry point per report that loads the tables stored under ``root`` and applies it.
Where a report's result can be stated in SQL, the module also carries that SQL as
a constant; the test suite runs it in DuckDB against the same tables.
"""
