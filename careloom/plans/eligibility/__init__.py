"""Patient eligibility for safety-net behavioural-health assistance."""
