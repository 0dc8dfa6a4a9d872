"""Named jobs and reports.

Each module holds pure functions of input DataFrames plus ``run_*`` functions
taking ``(spark, folder)`` that load the stored tables from ``folder`` and call
them. Where a report's result can be stated in SQL, the module also carries
that SQL (DuckDB dialect, over views named like the tables) as a constant; the
test suite checks the Spark result against it.
"""
