"""Diagnoses in long form, and the population reports built on them."""
