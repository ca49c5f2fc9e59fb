"""Batch jobs that read inputs, chain operators, and write tables and models to the given paths."""
