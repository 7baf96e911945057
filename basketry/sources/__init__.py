"""Data sources and sinks: incoming CSV files, input tables, stored tables and scratch space."""
