"""Billing jobs that load, aggregate and audit charges."""
