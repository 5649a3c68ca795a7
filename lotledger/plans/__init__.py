"""End-to-end jobs that compose the operators and publish their results."""
