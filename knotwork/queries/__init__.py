"""Built-in analyses over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The README describes the tables. Where a result can be expressed in SQL, the function is paired with a
DuckDB SQL constant as an independent reference implementation, and the tests compare the two. Analyses
that write files use a new subdirectory of the session's checkpoint directory.
"""
