"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per input, or is itself a store. Jobs that write also
take a ``store_dir`` and never modify ``data_dir``. A store that does not exist yet is seeded from
the tables in ``data_dir``. If ``store_dir`` is omitted, a new store is created in the shared
directory.
"""
