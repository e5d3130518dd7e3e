"""End-to-end jobs.

Each job function takes a session and the folder holding the input tables
(one ``{name}.parquet`` each) and returns its result as a DataFrame. Jobs that
write files put them below the shared folder named by ``spark.checkpoint.dir``.
Where a job's result can be stated in plain SQL, the statement sits next to it
as a ``*_SQL`` constant (DuckDB dialect, tables as views under their names);
the test suite checks the job against it.
"""
