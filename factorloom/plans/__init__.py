"""Predefined queries that take (`spark`, `data_dir`) and read the standard tables in `data_dir`.

Queries run the operators and jobs with default settings. Those that write output use a new
directory under `spark.checkpoint.dir`. Most modules have a `<module>_sql` counterpart with
equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""
