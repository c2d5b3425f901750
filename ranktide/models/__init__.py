"""Rank and content models, trained with Spark on the full fact data."""
