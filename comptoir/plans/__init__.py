"""End-to-end jobs.

Each module holds DataFrame-level jobs (tables in, table out) and, for each
report, a function ``name(spark, folder)`` that reads the landed tables of
``folder`` and returns the report.  Where a report's result can be stated
in SQL, the module also carries that statement as a constant (DuckDB
dialect, over tables registered under their names) used to test the job.
"""
