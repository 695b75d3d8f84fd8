"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that run a whole job write its files to scratch space; call the job directly to choose the output path.
Each query module's companion `_sql` module defines the same results in plain DuckDB SQL, as an independent
reference implementation for the tests.
"""
