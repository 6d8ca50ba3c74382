"""Reusable DataFrame operators: sequences, cells, features, models, metrics."""
