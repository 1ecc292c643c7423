"""Entry points that expose each job as a function of ``(spark, data_dir)`` over a folder of input tables.

Jobs that write output use a new scratch folder, and their queries return the rows read back
from it. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides
a DuckDB reference implementation that the tests compare against.
"""
