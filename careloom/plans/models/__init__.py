"""Machine learning models for outreach and planning. All scores are deterministic."""
