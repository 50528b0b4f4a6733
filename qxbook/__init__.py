"""Life-insurance portfolio analytics on Spark.

``operators`` and ``models`` contain DataFrame transformations. ``plans`` and ``streaming`` compose
them into jobs that take a session and a data directory.
"""

__version__ = "0.1.0"
