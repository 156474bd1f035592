"""Clinic utilisation: attendance, episodes of care and unduplicated patient counts."""
