"""Column expressions for the source's date strings, codes, numbers and notes.

All use Spark built-in functions and return null instead of raising on malformed input.
"""
