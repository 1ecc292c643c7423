"""Fault injection helpers that crash a job at a chosen point."""

from unittest import mock

from pyspark.sql import DataFrameWriter


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_write(table_name: str):
    """Return a context manager that crashes a write to the table after its side tables but before its rows."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer, path, *args, **kwargs):
        *_, table, _, subdir = path.split("/")
        if (table, subdir) == (table_name, "rows"):
            raise SimulatedCrash(path)
        return original_write(writer, path, *args, **kwargs)

    return mock.patch.object(DataFrameWriter, "parquet", write_or_crash)
