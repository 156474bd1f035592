"""Readers for source tables and writers for job results."""
