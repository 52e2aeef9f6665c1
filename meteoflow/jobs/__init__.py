"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

Beside each job that has one, a `*_SQL` constant states the same result in DuckDB SQL over
the same tables (registered as views under their names); the tests compare the two.
"""
