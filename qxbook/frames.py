"""DataFrame helpers shared by all layers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it requires no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
    )


def sort_report(report_df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort a small aggregate whose row count does not grow with the input.

    Coalescing to one partition avoids the sort's sampling pass and an extra shuffle.
    """
    return report_df.coalesce(1).orderBy(*sort_cols)
