"""Type casting and validation for the raw source tables."""
