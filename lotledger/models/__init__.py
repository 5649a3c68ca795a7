"""Models trained on and applied to the billing data."""
