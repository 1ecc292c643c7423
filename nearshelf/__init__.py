"""Item-based collaborative filtering on Apache Spark.

``functions``  column expressions
``sources``    reading and writing tables, CSV files and scratch data
``operators``  DataFrame transformations
``learning``   fitted models that complement the neighbour lists
``plans``      batch jobs that read input paths and write output paths
``streaming``  restartable streaming jobs that consume a feed
``queries``    entry points that run each job on a directory of tables
"""

__version__ = "0.1.0"
