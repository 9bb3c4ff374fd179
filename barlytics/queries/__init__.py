"""Built-in queries: functions that take a session and an input directory and return a DataFrame.

They run the operators and jobs on the input tables with the standard parameters. Jobs write to a
new directory under `spark.checkpoint.dir` on every call. The `sql` directory contains equivalent
DuckDB SQL for most queries, and the tests compare the results of the two implementations.
"""
