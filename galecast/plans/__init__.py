"""End-to-end jobs that chain operators, validate constraints and publish their results to a store."""
