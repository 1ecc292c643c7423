"""Batch jobs: each reads stored tables or files and writes tables or reports."""
