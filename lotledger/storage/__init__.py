"""Utilities for storing intermediate results and publishing job outputs."""
