"""Readers and writers: input tables, CSV files, keyed tables and scratch space."""
