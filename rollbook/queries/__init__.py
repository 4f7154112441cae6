"""Predefined jobs over a dataset folder; each takes `(spark, folder)` and returns a DataFrame.

The dataset is never modified. Jobs that write use a trial warehouse in scratch space, seeded with
the dataset's stored tables, and return what they read back from it. The `*_sql` modules are
independent reference implementations in DuckDB SQL, and the tests compare the two results.
"""
