"""Versioned table store: Parquet folders, plus a small manifest listing the current ones.

Jobs update several tables at once, and Spark cannot commit multiple writes atomically. Each write
therefore goes to a new folder, and one rename publishes a manifest of every table's folders::

    <root>/versions/0000000007.json
    <root>/policies/0000000007-<random>/part-....parquet

A job that fails midway publishes nothing, and readers keep the snapshot they opened. Files are
never overwritten or deleted. A store supports one writer at a time; a stale writer's commit fails.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.scaleout.parallel import run_concurrently
from qxbook.scaleout.scratch import new_checkpoint_path
from qxbook.schemas import STORED_TABLES, Table
from qxbook.sources.files import Folder
from qxbook.sources.tables import read_table, table_path

# Tiered compaction: this many patches or appended folders in one tier are merged into one in the
# next. Both the folder count and the rewrites per row grow logarithmically with the write count.
FAN_IN = 4

# Parquet stores min/max statistics per page, so a sorted-table lookup reads about this many rows.
_ROWS_PER_SORTED_PAGE = 1000

_TOMBSTONE_COLUMN = "_deleted"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a version since this one opened the store."""


@dataclass(frozen=True)
class TableManifest:
    """Manifest entry listing a table's folders. A patch overrides earlier rows with the same key.

    ``appends`` and ``merges`` count the writes since the last full overwrite. If ``sorted_by`` is
    set, all files are sorted by that column.
    """

    schema: str
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    appends: int = 0
    merges: int = 0
    sorted_by: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows, applying any patches (merge-on-read)."""
        rows = spark.read.schema(self.schema).parquet(*self.folders)
        if not self.patches:
            return rows
        patch = _deduplicate_patches(self.read_patches(spark), self.key)
        unchanged = rows.join(patch, list(self.key), "left_anti").select(*rows.columns)
        return unchanged.unionByName(
            patch.where(f"NOT {_TOMBSTONE_COLUMN}").drop(_TOMBSTONE_COLUMN)
        )

    def read_patches(self, spark: SparkSession) -> list[DataFrame]:
        """Return one DataFrame per patch, oldest first."""
        schema = f"{self.schema}, {_TOMBSTONE_COLUMN} boolean"
        return [spark.read.schema(schema).parquet(patch) for patch in self.patches]


def _save_parquet(rows: DataFrame, folder: str, sorted_by: str | None = None) -> None:
    if sorted_by is None:
        rows.write.parquet(folder)
    else:
        # Break ties by row hash so that a skewed value can be split across tasks.
        writer = rows.orderBy(sorted_by, F.xxhash64(*rows.columns)).write
        writer.option("parquet.page.row.count.limit", _ROWS_PER_SORTED_PAGE).parquet(
            folder
        )


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. Exports pass a custom ``save`` to write other formats."""

    name: str
    rows: DataFrame
    save: Callable[[DataFrame, str], None] = _save_parquet

    def write(self, manifest: TableManifest | None, folder: str) -> TableManifest:
        """Write the rows to ``folder`` and return the table's new manifest."""
        self.save(self.rows, folder)
        return TableManifest(
            ", ".join(f"`{name}` {dtype}" for name, dtype in self.rows.dtypes), [folder]
        )


@dataclass(frozen=True)
class Append:
    """Append rows whose keys are not already in the table."""

    name: str
    rows: DataFrame

    def write(self, manifest: TableManifest | None, folder: str) -> TableManifest:
        """Write the rows to ``folder`` and return the table's new manifest."""
        if manifest is None:
            return Replace(self.name, self.rows).write(manifest, folder)
        if manifest.patches:
            # A patch may hold a tombstone for one of these keys, so write the rows as a newer patch.
            return Merge(self.name, manifest.key, self.rows).write(manifest, folder)
        retained, to_compact = _split_for_compaction(
            manifest.folders, manifest.appends + 1
        )
        earlier = (
            [replace(manifest, folders=to_compact).read(self.rows.sparkSession)]
            if to_compact
            else []
        )
        _save_parquet(union_all([*earlier, self.rows]), folder, manifest.sorted_by)
        return replace(
            manifest, folders=[*retained, folder], appends=manifest.appends + 1
        )


@dataclass(frozen=True)
class Merge:
    """Upsert ``rows`` by key and delete the keys in ``deletions``, which must not overlap them.

    Only the changed rows are written, so the cost is independent of the table size.
    """

    name: str
    key: Sequence[str]
    rows: DataFrame | None = None
    deletions: DataFrame | None = None

    def write(self, manifest: TableManifest | None, folder: str) -> TableManifest:
        """Write the upserts and tombstones to ``folder`` and return the table's new manifest."""
        if manifest is None:
            return Replace(self.name, self.rows).write(manifest, folder)
        parts = []
        if self.rows is not None:
            parts.append(self.rows.selectExpr("*", f"false AS {_TOMBSTONE_COLUMN}"))
        if self.deletions is not None:
            parts.append(
                self.deletions.selectExpr(*self.key, f"true AS {_TOMBSTONE_COLUMN}")
            )
        patch = union_all(parts)
        key = manifest.key if manifest.patches else self.key
        retained, to_compact = _split_for_compaction(
            manifest.patches, manifest.merges + 1
        )
        earlier = replace(manifest, patches=to_compact).read_patches(patch.sparkSession)
        _save_parquet(
            _deduplicate_patches([*earlier, patch], key), folder, manifest.sorted_by
        )
        return replace(
            manifest, patches=[*retained, folder], key=key, merges=manifest.merges + 1
        )


@dataclass(frozen=True)
class VersionMetadata:
    """A small JSON value published with a version, such as the maximum id.

    The next version drops it unless it is set again, so another job's commit cannot leave it stale.
    """

    name: str
    value: object


Change = Replace | Append | Merge | VersionMetadata


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of one store version. Updates return a new ``Store``.

    ``progress`` holds each stream's last micro-batch id, committed atomically with its changes.
    ``era`` counts how many times the store has been reset for a new book.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, TableManifest] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    era: int = 0
    notes: Mapping[str, object] = field(default_factory=dict)
    staged_notes: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None, seed_dir: str | None = None
    ) -> "Store":
        """Open the latest version at ``root``, or a new store in the shared folder if it is unset.

        A new store is seeded with the life table, policies and claims in ``seed_dir``. Seeding is
        copy-on-write: the files are read in place and must not change until compaction.
        """
        root = Folder(spark, root or new_checkpoint_path(spark, "store")).full_path()
        versions_dir = Folder(spark, f"{root}/versions")
        if version := _find_latest_version(versions_dir):
            manifest = json.loads(versions_dir.read_text(_manifest_name(version)))
            tables = {
                name: TableManifest(**entry)
                for name, entry in manifest.pop("tables").items()
            }
            return cls(spark, root, version, tables, **manifest)
        return cls(
            spark,
            root,
            tables=_load_seed_manifests(spark, seed_dir) if seed_dir else {},
        )

    def refreshed(self) -> "Store":
        """Return the latest version, or ``self`` if nothing newer has been published."""
        latest = Store.open(self.spark, self.root)
        return latest if latest.version > self.version else self

    def emptied(self) -> "Store":
        """Return this version with all tables, ledgers and stream progress reset for a new book."""
        return Store(self.spark, self.root, self.version, era=self.era + 1)

    def sorted_by(self, column: str, names: Sequence[str]) -> "Store":
        """Stage a sorted rewrite of tables not yet sorted by ``column``; later writes stay sorted."""
        unsorted = [name for name in names if self.tables[name].sorted_by != column]
        save = partial(_save_parquet, sorted_by=column)
        staged = self.stage(
            *[Replace(name, self.read(name), save) for name in unsorted]
        )
        sorted_manifests = {
            name: replace(staged.tables[name], sorted_by=column) for name in unsorted
        }
        return staged.with_listings(sorted_manifests)

    def has(self, name: str) -> bool:
        """Return whether the table exists in this version."""
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        if not self.has(name):
            raise KeyError(
                f"{self.root} has no table {name}, only {sorted(self.tables)}"
            )
        return self.tables[name].read(self.spark)

    def is_compact(self, name: str) -> bool:
        """Return whether the table consists of a single folder inside the store."""
        first, *others = (*self.tables[name].folders, *self.tables[name].patches)
        return not others and first.startswith(f"{self.root}/{name}/")

    def location(self, name: str) -> str:
        """Return the path of a study, export or compacted table, for external readers."""
        if not self.is_compact(name):
            raise ValueError(
                f"{name} is not a single folder of the store; compact it first"
            )
        return self.tables[name].folders[0]

    def stage(self, *changes: Change) -> "Store":
        """Write the changes (one per table) without publishing; only the returned store sees them."""
        metadata = {
            change.name: change.value
            for change in changes
            if isinstance(change, VersionMetadata)
        }
        changes = [
            change for change in changes if not isinstance(change, VersionMetadata)
        ]
        writes = [
            partial(
                change.write,
                self.tables.get(change.name),
                self._new_folder(change.name),
            )
            for change in changes
        ]
        manifests = run_concurrently(self.spark, writes)
        staged = replace(self, staged_notes={**self.staged_notes, **metadata})
        return staged.with_listings(
            {change.name: manifest for change, manifest in zip(changes, manifests)}
        )

    def with_listings(self, manifests: Mapping[str, TableManifest | None]) -> "Store":
        """Return this version with separately staged manifests applied; ``None`` drops a table."""
        tables = {**self.tables, **manifests}
        return replace(
            self, tables={name: entry for name, entry in tables.items() if entry}
        )

    def changed_since(self, earlier: "Store") -> dict[str, TableManifest]:
        """Return the table manifests staged since ``earlier``, to pass to ``with_listings``."""
        return {
            name: manifest
            for name, manifest in self.tables.items()
            if manifest != earlier.tables.get(name)
        }

    def with_progress(self, stream_name: str, batch_id: int) -> "Store":
        """Return this version with the micro-batch recorded as applied."""
        return replace(self, progress={**self.progress, stream_name: batch_id})

    def publish(self) -> "Store":
        """Atomically publish all staged changes as the next version."""
        tables = {name: asdict(manifest) for name, manifest in self.tables.items()}
        versions_dir = Folder(self.spark, f"{self.root}/versions")
        temp_name = f"draft-{uuid.uuid4().hex}"
        state = {"progress": self.progress, "era": self.era, "notes": self.staged_notes}
        versions_dir.write_text(temp_name, json.dumps({"tables": tables, **state}))
        if not versions_dir.rename(temp_name, _manifest_name(self.version + 1)):
            raise ConcurrentWriteError(
                f"{self.root} has moved on from version {self.version}"
            )
        return replace(
            self, version=self.version + 1, notes=self.staged_notes, staged_notes={}
        )

    def commit(self, *changes: Change) -> "Store":
        """Stage the changes and publish them atomically."""
        return self.stage(*changes).publish()

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{self.version + 1:010d}-{uuid.uuid4().hex}"


def load(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables from either a plain data folder or a store."""
    store = Store.open(spark, data_dir)
    return [
        (
            store.read(table.name)
            if store.has(table.name)
            else read_table(spark, table, table_path(data_dir, table))
        )
        for table in tables
    ]


def create_views(spark: SparkSession, data_dir: str) -> None:
    """Register the life table, policies and claims of a data folder or store as temp views."""
    for table, rows in zip(STORED_TABLES, load(spark, data_dir, *STORED_TABLES)):
        rows.createOrReplaceTempView(table.name)


def _load_seed_manifests(
    spark: SparkSession, seed_dir: str
) -> dict[str, TableManifest]:
    seed = Store.open(spark, seed_dir)
    return {
        table.name: seed.tables.get(
            table.name, TableManifest(table.ddl, [table_path(seed.root, table)])
        )
        for table in STORED_TABLES
    }


def _split_for_compaction(
    folders: Sequence[str], write_count: int
) -> tuple[Sequence[str], Sequence[str]]:
    """Split folders into those to retain and the newest ones, which this write compacts."""
    num_retained = len(folders)
    while write_count % FAN_IN == 0:
        num_retained = num_retained - (FAN_IN - 1)
        write_count = write_count // FAN_IN
    return folders[:num_retained], folders[num_retained:]


def _deduplicate_patches(patches: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return each key's row from the latest patch that contains it."""
    if len(patches) == 1:
        return patches[0]
    ranked = union_all(
        patch.withColumn("_rank", F.lit(rank)) for rank, patch in enumerate(patches)
    )
    latest_row = F.max_by(F.struct(*patches[0].columns), "_rank")
    latest = ranked.groupBy(*key).agg(latest_row.alias("_row"))
    # Select the key from the grouping columns so that filters on it are pushed down to the scan.
    return latest.select(
        *[name if name in key else f"_row.{name}" for name in patches[0].columns]
    )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(versions_dir: Folder) -> int:
    """Find the latest version by exponential search, relying on contiguous version numbers.

    This avoids listing the thousands of manifests that a stream can produce.
    """
    version, step = 0, 1
    while step:
        if versions_dir.holds(_manifest_name(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
