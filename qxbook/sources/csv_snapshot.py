"""CSV export and import with lossless round-tripping.

The dialect is RFC 4180 in UTF-8 with a header. Null is an empty field; an empty string is ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from qxbook.functions.rounding import round_half_up
from qxbook.schemas import Table
from qxbook.sources.tables import read_table

# Decimal places for life table columns in text exports.
RATE_DECIMALS = {"qx": 6, "ex": 1}

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset this defaults to NUL, which the reader would then drop when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_ROWS_PER_FILE = 2_000_000


def round_for_export(rows: DataFrame) -> DataFrame:
    """Round any life table columns to their published precision."""
    scales = {
        name: scale for name, scale in RATE_DECIMALS.items() if name in rows.columns
    }
    return rows.withColumns(
        {name: round_half_up(name, scale) for name, scale in scales.items()}
    )


def export_table(rows: DataFrame, folder: str) -> None:
    """Write a stored table as CSV to a new folder."""
    round_for_export(rows).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(folder)


def read_export(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read a CSV snapshot written by ``export_table``."""
    # Spark reads nullValue as null even when quoted, so use a sentinel that no field can equal.
    null_sentinel = uuid.uuid4().hex
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": null_sentinel,
    }
    return read_table(spark, table, folder, "csv", **options)
