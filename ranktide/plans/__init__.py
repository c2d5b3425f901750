"""Batch jobs that chain sources and operators and write the results."""
