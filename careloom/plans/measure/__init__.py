"""The depression screening and follow-up quality measure."""
