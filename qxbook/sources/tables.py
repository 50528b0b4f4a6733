"""Readers for the tables in a data folder, using declared schemas instead of schema inference."""

from pyspark.sql import DataFrame, SparkSession

from qxbook.schemas import Table
from qxbook.sources.files import Folder


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or folder within a data folder."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(
    spark: SparkSession,
    table: Table,
    path: str,
    file_format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Read a table with its declared schema from any file format Spark supports."""
    return spark.read.load(path, format=file_format, schema=table.ddl, **options)


def stream_table(
    spark: SparkSession, table: Table, path: str, **options: str | int
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    if not Folder(spark, path).exists():
        # The file source requires a directory or glob, so wrap a single file's name in a glob.
        parent, _, name = path.rpartition("/")
        if not Folder(spark, parent).holds(name):
            raise FileNotFoundError(f"there is no {path} to follow")
        path = f"{parent}/{{{name}}}"
    return spark.readStream.load(path, format="parquet", schema=table.ddl, **options)
