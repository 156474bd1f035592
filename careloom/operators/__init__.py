"""Generic DataFrame operators, independent of the clinical tables.

All are designed for skewed input, where one key may account for a large share of the rows.
"""
