"""Billing pipeline steps, implemented as DataFrame transformations."""
