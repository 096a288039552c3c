"""Batch jobs and reports. Each takes a session and the location of its input tables.

Beside each module stands a ``*_sql`` module that states the same results in plain DuckDB SQL.
The tests compare the two.
"""
