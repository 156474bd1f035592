"""Patient insurance coverage by payer class over time."""
