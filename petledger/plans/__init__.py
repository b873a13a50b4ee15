"""Jobs: each reads the snapshot and warehouse tables from a folder and returns a DataFrame.

A job is a thin declaration over the operators; Catalyst plans it as one
query. Modules also hold reference SQL (DuckDB dialect, over the same tables
registered as views by name) that states what a job returns, for tests.
"""
