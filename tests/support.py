"""Row builders and comparison helpers for tests. All people and IDs are synthetic."""

import math
import os
import time
from collections import namedtuple
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from qxbook.schemas import INPUT_TABLES

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)

StageRows = namedtuple("StageRows", "scanned shuffled written bytes_sent")

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_rate(age, qx, gender="Female", is_smoker=False, ex=1.0):
    return {"age": age, "gender": gender, "is_smoker": is_smoker, "qx": qx, "ex": ex}


def policy(policy_id, **fields):
    return {
        "policy_id": policy_id,
        "holder_name": f"Holder of {policy_id}",
        "holder_age": 60,
        "holder_gender": "Female",
        "is_smoker": False,
        "sum_assured": 1000.0,
        "annual_premium": 200.0,
        "risk_class": "Substandard",
        "status": "Active",
        **fields,
    }


def make_claim(claim_id, policy_id, **fields):
    return {
        "claim_id": claim_id,
        "policy_id": policy_id,
        "claim_amount": 1000.0,
        "accident_date": date(2024, 3, 1),
        "report_delay_days": 10,
        **fields,
    }


def notice(notice_id, policy_id, **fields):
    return {
        "notice_id": notice_id,
        "policy_id": policy_id,
        "accident_date": date(2024, 2, 1),
        "report_delay_days": 3,
        "notified_at": NOON,
        **fields,
    }


def make_application(application_id, **fields):
    return {
        "application_id": application_id,
        "holder_name": f"Applicant {application_id}",
        "holder_age": 40,
        "holder_gender": "Male",
        "is_smoker": 0,
        "sum_assured": 100_000.0,
        "submitted_at": NOON,
        **fields,
    }


def make_status_change(change_id, policy_id, new_status, hours=0):
    return {
        "change_id": change_id,
        "policy_id": policy_id,
        "new_status": new_status,
        "changed_at": NOON + timedelta(hours=hours),
    }


def make_feed_row(row_id, row, batch_id=1, sent_at=NOON, **overrides):
    """Convert a typed row to a raw feed row with string values and batch metadata."""
    string_values = {
        name: (
            None
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )
        for name, value in row.items()
    }
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "sent_at": sent_at,
        **string_values,
        **overrides,
    }


def make_arrow_table(table, rows):
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.dtype]) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_input_file(data_dir, table, rows):
    """Append a Parquet file to a table, with the latest mtime so streams read files in order."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"{file_index:03}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    os.utime(path, (time.time(), time.time() + file_index))


def write_book(data_dir, files=1, **rows):
    """Write every input table to ``data_dir``, split round-robin across ``files`` files."""
    for table in INPUT_TABLES:
        for file_index in range(files):
            append_input_file(
                data_dir, table, rows.get(table.name, [])[file_index::files]
            )
    return str(data_dir)


def collect_dicts(rows):
    """Collect a DataFrame as a list of dicts."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows, *columns):
    """Collect a DataFrame, or the given columns, as a sorted list of tuples."""
    records = collect_dicts(rows.select(*columns) if columns else rows)
    return sorted((tuple(row.values()) for row in records), key=_sort_key)


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path / "*" if path.is_dir() else path)).to_view(
                path.stem
            )
        return pa.table(connection.sql(sql))


def read_pandas_table(data_dir, name):
    """Read an input table as a pandas DataFrame."""
    return run_duckdb_sql(f"FROM {name}", data_dir).to_pandas()


def read_rated_policies(data_dir):
    """Return policies inner-joined to their mortality rates as a pandas DataFrame."""
    return read_pandas_table(data_dir, "policies").merge(
        read_pandas_table(data_dir, "mortality_life_table"),
        left_on=["holder_age", "holder_gender", "is_smoker"],
        right_on=["age", "gender", "is_smoker"],
    )


def assert_same_table(actual, expected, tolerances=None):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order.

    ``tolerances`` maps a rounded column to one unit in its last digit, as ties may round either way.
    """
    actual, expected = _strip_timezones(actual), _strip_timezones(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name, value in actual_row.items():
            abs_tol = 1e-7 + (tolerances or {}).get(name, 0)
            assert _values_match(value, expected_row[name], abs_tol), (
                actual_row,
                expected_row,
            )


def get_physical_plan(rows):
    """Return a DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_rows(spark):
    """Yield a list that is filled on exit with ``StageRows`` for each stage run in the block."""
    spark_context = spark.sparkContext._jsc.sc()
    first_stage_id, stages = _next_stage_id(spark), []
    yield stages
    spark_context.listenerBus().waitUntilEmpty()
    to_java_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for stage_id in range(first_stage_id, _next_stage_id(spark)):
        tasks = to_java_list(spark_context.statusStore().taskList(stage_id, 0, 1000))
        metrics = [
            task.taskMetrics().get() for task in tasks if task.status() == "SUCCESS"
        ]
        input_rows = [m.inputMetrics().recordsRead() for m in metrics]
        shuffle_read_rows = [m.shuffleReadMetrics().recordsRead() for m in metrics]
        output_rows = [m.outputMetrics().recordsWritten() for m in metrics]
        shuffle_write_bytes = sum(
            m.shuffleWriteMetrics().bytesWritten() for m in metrics
        )
        stages.append(
            StageRows(input_rows, shuffle_read_rows, output_rows, shuffle_write_bytes)
        )


def _next_stage_id(spark):
    """Return the next stage ID by running a trivial stage, since IDs are assigned sequentially."""
    return (
        spark.sparkContext.range(1, numSlices=1)
        .map(lambda _: TaskContext.get().stageId())
        .sum()
        + 1
    )


def _values_match(actual, expected, abs_tol):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected


def _strip_timezones(table):
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row):
    return [(value is not None, value) for value in row]
