"""Batch jobs.

Every job is a function ``(spark, source, config) -> DataFrame``. ``source`` locates the input tables (see
``sources.workspace.Workspace``), and ``config`` provides the column roles, table names and parameters. A module's
``__all__`` lists its jobs. The corresponding ``*_sql`` module contains reference implementations in plain DuckDB SQL,
which the tests compare the jobs against.
"""
