"""The jobs and reports, one package for each area of the clinic's work.

In every package, ``queries`` holds the standard runs, which take a session and a folder of source
tables. The other modules hold the logic, which takes a ``Chart`` and settings. ``sql`` states the
same results a second time, in plain DuckDB SQL, for the tests to compare against.
"""
