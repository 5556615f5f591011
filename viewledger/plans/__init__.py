"""The batch jobs and reports, with one package for each stage of the data's way.

Each job takes a session and the folder to read, and returns a DataFrame. Those that store tables
also take a warehouse folder; without one they write to a new folder in the shared scratch space.

A module's `_sql` twin states the same results in DuckDB SQL, which the tests compare them with.
"""
