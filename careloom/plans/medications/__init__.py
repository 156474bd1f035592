"""Prescription days' supply and medication adherence."""
