"""Batch jobs over a directory of input tables.

Most jobs have a ``.sql`` file of the same name alongside them. It defines the expected result in plain
DuckDB SQL, and the tests compare the job's output against it.
"""
