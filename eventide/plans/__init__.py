"""The analytics jobs. Each job is a function ``(spark, tables_dir, **params) -> DataFrame`` that
reads the stored tables from ``tables_dir``; parameters default to the job's documented constants.
Where a job's result can be stated in SQL, the module holds that SQL as a constant (DuckDB
dialect, tables as views under their names) so the job can be checked against it."""
