"""Atomic multi-table commits on plain files.

A job writes its results to new folders and then publishes them by creating one small manifest
that lists the folders of every table::

    STORE/_versions/0000000002.json
    STORE/bookings/0000000001-<random>/    base: all rows
    STORE/bookings/0000000002-<random>/    delta: only the rows that changed since

Readers use the latest manifest, so they see all of a job's changes or none, and a job that
fails midway leaves nothing visible. Nothing is ever overwritten or deleted. A store supports one
writer at a time; a second writer that started from the same version fails to publish.

A table that is read by key can be kept sorted by that key. Parquet statistics then let a lookup
skip all pages except those near its keys, so its cost is independent of the table size.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit

from nightledger.operators.frames import run_concurrently
from nightledger.operators.joins import semi_join
from nightledger.operators.keyed import latest_per_key, key_range_filter, upsert
from nightledger.sources.csv_files import read_csv, write_csv
from nightledger.sources.files import Folder
from nightledger.sources.scratch import new_scratch_path

# Tiered compaction: this many delta folders at the same merge level are merged into one, so the
# number of times a row is rewritten is logarithmic in the number of later writes.
MERGE_FAN_IN = 6
_SORTED_PAGE_ROWS = 500


@dataclass(frozen=True)
class Replace:
    """Replace the table's contents with ``rows``."""

    rows: DataFrame
    format: Literal["parquet", "csv"] = "parquet"
    partition_by: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, which must be unique on ``key``, into the table.

    A key is deleted when its latest row fails the SQL predicate ``kept_if``.
    """

    rows: DataFrame
    key: Sequence[str]
    kept_if: str = "true"


Change = Replace | Append | Upsert
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's entry in a manifest. With a ``key``, later folders supersede earlier ones."""

    ddl: str
    format: str
    key: list[str]
    folders: list[str]
    # Merge level of each trailing delta folder: how many times its rows have been merged.
    merges: list[int] = field(default_factory=list)
    order: list[str] = field(default_factory=list)
    kept_if: str = "true"


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _parquet_writer(
    rows: DataFrame, order: list[str], is_update: bool
) -> DataFrameWriter:
    """Return a writer that sorts by ``order``, if given.

    A single update is only sorted within partitions; its first merge sorts it globally.
    """
    if not order:
        return rows.write
    sort_keys = list(map(expr, order))
    sorted_df = (
        rows if is_update else rows.repartitionByRange(*sort_keys)
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.write.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)


class TableStore(Mapping[str, DataFrame]):
    """A snapshot of the tables in ``path``, as of opening or this instance's latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self.version = self._latest_version()
        self.last_batch_id = -1
        self._listings: dict[str, _ManifestEntry] = {}
        self._initial: dict[str, DataFrame] = {}
        self._orders: dict[str, list[str]] = {}
        if self.version:
            manifest = json.loads(self._folder.read_text(_manifest_name(self.version)))
            self.last_batch_id = manifest["last_batch_id"]
            self._listings = {
                name: _ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._read(self._listings[name])
            if name in self._listings
            else self._initial[name]
        )

    def __contains__(self, name: object) -> bool:
        return name in self._listings or name in self._initial

    def __iter__(self) -> Iterator[str]:
        return iter(self._listings | self._initial)

    def __len__(self) -> int:
        return len(self._listings | self._initial)

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join a table with ``keys_df`` on all columns of ``keys_df``; see :meth:`narrowed`."""
        predicate = self.scan_filter(name, keys_df)
        return self.narrowed(
            name,
            lambda rows: semi_join(rows.filter(predicate), keys_df, keys_df.columns),
        )

    def scan_filter(self, name: str, keys_df: DataFrame) -> Column:
        """Return a page-skipping predicate that holds for every row matching ``keys_df``."""
        order = self._listings[name].order if name in self._listings else []
        return (
            key_range_filter(keys_df, order[0])
            if order and order[0] in keys_df.columns
            else lit(True)
        )

    def keep_sorted(self, **sort_orders: str | Sequence[str]) -> None:
        """Set each named table's sort order for writes: an integer key or several SQL expressions."""
        for name, order in sort_orders.items():
            self._orders[name] = [order] if isinstance(order, str) else list(order)

    def narrowed(self, name: str, row_filter: RowFilter) -> DataFrame:
        """Return a table filtered by ``row_filter``, which must only use immutable columns.

        The filter is applied before row versions are merged, so a selective read shuffles
        neither the table nor its accumulated updates.
        """
        if name not in self._listings:
            return row_filter(self._initial[name])
        entry = self._listings[name]
        return self._scan(entry, entry.folders, row_filter).filter(entry.kept_if)

    def publish(
        self, changes: Mapping[str, Change], batch_id: int | None = None
    ) -> None:
        """Write the changes concurrently and commit them atomically."""
        staged_tables = Draft(self)
        staged_tables.write_all(changes)
        staged_tables.publish(batch_id)

    def start_from(self, tables: Mapping[str, DataFrame]) -> None:
        """Set the initial contents of unpublished tables. Their first change writes them in full."""
        self._initial.update(tables)

    @property
    def unpublished(self) -> list[str]:
        """Names of the tables still read from the DataFrames passed to :meth:`start_from`."""
        return [name for name in self._initial if name not in self._listings]

    def compact(self) -> None:
        """Rewrite every table that is spread over several folders into a single one."""
        fragmented_tables = [
            name for name, entry in self._listings.items() if len(entry.folders) > 1
        ]
        self.publish({name: Replace(self[name]) for name in fragmented_tables})

    def folders(self, name: str) -> list[str]:
        """Return a table's data folder paths, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self._listings[name].folders]

    def write_folder_list(self) -> None:
        """List the current folders, one per line, for readers that cannot parse manifests.

        The list is written to ``current-VERSION.txt``; readers should use the highest version.
        """
        folders = sorted(
            name for entry in self._listings.values() for name in entry.folders
        )
        self._folder.create_text(
            f"current-{self.version:010d}.txt", "\n".join([*folders, ""])
        )

    def superseded_folders(self) -> list[str]:
        """Return folders unused by this or any later version, for retention cleanup."""
        candidates = {
            f"{self.path}/{table}/{name}"
            for table in self._listings
            for name in self._folder.names(f"{table}/*")
            if name < f"{self.version + 1:010d}"
        }
        return sorted(candidates.difference(*map(self.folders, self._listings)))

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _scan(
        self,
        entry: _ManifestEntry,
        folders: list[str],
        row_filter: RowFilter = lambda rows: rows,
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if entry.format == "csv":
            stored_df = read_csv(self.spark, paths, entry.ddl)
        else:
            stored_df = self.spark.read.schema(entry.ddl).parquet(*paths)
        if not entry.key or len(folders) == 1:
            return row_filter(stored_df)
        # A table's paths differ first in their version number, so they sort in commit order.
        versions_df = row_filter(
            stored_df.withColumn("_path", col("_metadata.file_path"))
        )
        return latest_per_key(versions_df, entry.key, "_path").drop("_path")

    def _read(self, entry: _ManifestEntry) -> DataFrame:
        base_folder, *delta_folders = entry.folders
        if entry.key and delta_folders:
            rows = upsert(
                self._scan(entry, [base_folder]),
                self._scan(entry, delta_folders),
                entry.key,
            )
        else:
            rows = self._scan(entry, entry.folders)
        return rows.filter(entry.kept_if)

    def _write(self, name: str, change: Change) -> _ManifestEntry:
        rows, current = change.rows, self._listings.get(name)
        layout = change if isinstance(change, Replace) else Replace(rows)
        ddl = ", ".join(f"`{column}` {data_type}" for column, data_type in rows.dtypes)
        is_compatible = current is not None and (ddl, layout.format) == (
            current.ddl,
            current.format,
        )
        order = self._orders.get(name, current.order if is_compatible else [])
        new_entry = _ManifestEntry(ddl, layout.format, key=[], folders=[], order=order)
        if isinstance(change, Upsert):
            new_entry = replace(new_entry, key=list(change.key), kept_if=change.kept_if)

        if current and not isinstance(change, Replace):
            if not is_compatible:
                raise ValueError(
                    f"{name} holds {current.format} of ({current.ddl}), not ({ddl})"
                )
            if not new_entry.key:
                new_entry = replace(new_entry, key=current.key, kept_if=current.kept_if)
            merge_levels = current.merges
            level = 0
            num_peers = MERGE_FAN_IN - 1
            while merge_levels[-num_peers:] == [level] * num_peers:
                merge_levels = merge_levels[:-num_peers]
                level = level + 1
            num_retained = len(current.folders) - level * num_peers
            if level:
                rows = upsert(
                    self._scan(current, current.folders[num_retained:]),
                    rows,
                    new_entry.key,
                )
            new_entry = replace(
                new_entry,
                folders=current.folders[:num_retained],
                merges=[*merge_levels, level],
            )
        elif name in self._initial and not isinstance(change, Replace):
            rows = upsert(self._initial[name], rows, new_entry.key)

        folder = f"{name}/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        if layout.format == "csv":
            write_csv(rows, f"{self.path}/{folder}")
        else:
            writer = _parquet_writer(
                rows, order, is_update=new_entry.merges[-1:] == [0]
            )
            writer.parquet(f"{self.path}/{folder}", partitionBy=layout.partition_by)
        return replace(new_entry, folders=[*new_entry.folders, folder])

    def _commit(
        self, staged_entries: Mapping[str, _ManifestEntry], batch_id: int | None
    ) -> None:
        entries = {**self._listings, **staged_entries}
        last_batch_id = self.last_batch_id if batch_id is None else batch_id
        manifest = {
            "last_batch_id": last_batch_id,
            "tables": {name: asdict(entry) for name, entry in entries.items()},
        }
        self._folder.create_text(
            _manifest_name(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version, self.last_batch_id, self._listings = (
            self.version + 1,
            last_batch_id,
            entries,
        )


class Draft(Mapping[str, DataFrame]):
    """Uncommitted tables, each written once, that can be validated before they are published."""

    def __init__(self, store: TableStore) -> None:
        self.spark = store.spark
        self._store = store
        self._written: dict[str, _ManifestEntry] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._store._read(self._written[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self._written)

    def __len__(self) -> int:
        return len(self._written)

    def write(self, name: str, change: Change) -> None:
        self._written[name] = self._store._write(name, change)

    def write_all(self, changes: Mapping[str, Change]) -> None:
        run_concurrently(
            self.spark, lambda name: self.write(name, changes[name]), changes
        )

    def publish(self, batch_id: int | None = None) -> None:
        """Commit the staged tables. Streaming jobs pass the id of the micro-batch being applied."""
        self._store._commit(self._written, batch_id)


def open_store(spark: SparkSession, path: str | None, purpose: str) -> TableStore:
    """Open the store at ``path``, or a new one in the shared scratch folder for a one-off run."""
    return TableStore(spark, path or new_scratch_path(spark, purpose))
