"""Run a streaming query into a store, applying each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.scaleout.scratch import checkpointed
from qxbook.schemas import Table
from qxbook.sources.files import Folder
from qxbook.sources.store import Change, Store, ConcurrentWriteError
from qxbook.sources.tables import stream_table, table_path

# Takes the current store and a micro-batch, and returns the changes to commit.
BatchHandler = Callable[[Store, DataFrame], Sequence[Change]]

# Maximum number of policy ids listed individually in a pushdown filter.
_MAX_LISTED_POLICY_IDS = 256


@dataclass(frozen=True)
class Pacing:
    """Micro-batch size and trigger settings for a stream.

    With an ``interval`` such as ``"1 minute"``, the job polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pacing()


def read_input_stream(
    spark: SparkSession, data_dir: str, table: Table, trigger_config: Pacing
) -> DataFrame:
    """Read a data folder's table as a stream. Store tables get rewritten, so cannot be streamed."""
    if Store.open(spark, data_dir).has(table.name):
        raise ValueError(
            f"{data_dir} is a store; follow a folder that {table.name} files arrive in"
        )
    options = (
        {"maxFilesPerTrigger": trigger_config.files_per_batch}
        if trigger_config.files_per_batch
        else {}
    )
    return stream_table(spark, table, table_path(data_dir, table), **options)


def deduplicate_stream(messages: DataFrame) -> DataFrame:
    """Emit each distinct message once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all copies of a message to one task. An aggregation combines
    them map-side, and its state shows whether the message appeared in an earlier micro-batch.
    """
    timestamped = messages.withColumn("batch_time", F.current_timestamp())
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        timestamped.groupBy(*messages.columns)
        .agg(is_new)
        .where("is_new")
        .drop("is_new")
    )


def build_policy_pushdown_filter(batch: DataFrame) -> Column:
    """Build a predicate on the micro-batch's policy ids that can be pushed down to Parquet.

    Small batches list the ids; large ones use their min/max range. The predicate may also match
    other policies, so a join is still required.
    """
    policy_id = F.col("policy_id")
    ids = batch.select(policy_id).dropna()
    # take() needs no shuffle, so it is a cheap way to detect a large micro-batch.
    first_ids = [row.policy_id for row in ids.take(_MAX_LISTED_POLICY_IDS + 1)]
    if len(first_ids) > _MAX_LISTED_POLICY_IDS:
        return policy_id.between(*ids.agg(F.min(policy_id), F.max(policy_id)).first())
    # Parquet skips pages per value for ORed equalities, but only by overall range for an IN list.
    return _build_balanced_or(
        [policy_id == value for value in sorted(set(first_ids))] or [F.lit(False)]
    )


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    handler: BatchHandler,
    trigger_config: Pacing,
    lookup_tables: Sequence[str] = (),
) -> Store:
    """Apply ``handler`` to each micro-batch and return the resulting store.

    A micro-batch's changes and batch id are committed as one version. On restart Spark replays the
    in-flight batch, and the stored id shows whether it was already committed.

    The first micro-batch processes the backlog and may need to scan the ``lookup_tables`` in full.
    If another follows, they are sorted once by policy id so that ``build_policy_pushdown_filter``
    can skip most pages. After the store is reset for a new book, the stream uses a new checkpoint.
    """
    era = store.era
    checkpoint = f"{store.root}/streams/{name}" + (f"-{era}" if era else "")
    if name in store.progress and not Folder(store.spark, checkpoint).exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches would pass for replays"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = store.refreshed()
        if store.era != era:
            raise ConcurrentWriteError(
                f"{store.root} holds a new book; start {name} again"
            )
        # Even a skipped batch must be materialized, once, for Spark to commit the streaming state.
        batch = checkpointed(batch)
        if batch_id > store.progress.get(name, -1):
            if name in store.progress:
                store = store.sorted_by("policy_id", lookup_tables)
            changes = handler(store, _rebind_to_session(store.spark, batch))
            store = store.with_progress(name, batch_id).commit(*changes)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name in store.progress:
        return store
    # No files have arrived yet, so run an empty batch to create the job's tables.
    return store.commit(
        *handler(store, store.spark.createDataFrame([], stream_df.schema))
    )


def _build_balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree; a long chain causes deep recursion in Spark."""
    mid = len(conditions) // 2
    return (
        _build_balanced_or(conditions[:mid]) | _build_balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind the batch to the caller's session, as a stateful stream's session has AQE disabled."""
    view = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
