"""Data sources and sinks: input tables, staged CSV files, stored tables and scratch space."""
