"""Jobs and reports, with one package per type of exchange data.

In each package, `queries.py` defines the named queries. They take a session and the source table directory,
pass those tables to the functions in the other modules and return a DataFrame. A query that loads data
writes to a temporary warehouse and reads its result back from there. The `sql` directory implements the
same queries in DuckDB SQL as an independent cross-check.
"""
