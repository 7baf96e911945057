"""Batch jobs that combine operators and write to the warehouse."""
