"""Versioned tables for write-audit-publish, stored as immutable Parquet folders and numbered manifests.

    <table>/data/<write id>/[table_part=<value>/]*.parquet
    <table>/versions/00000007.json      manifest for version 7: folders, schema and metadata (notes)

Writes only add folders, and readers use the latest version, so a job that fails at any point leaves
the previous version readable. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronomart.operators.joins import build_exclusion_filter
from chronomart.operators.sizing import is_small
from chronomart.session import create_empty_df
from chronomart.storage import files
from chronomart.storage.parquet import write_parquet

PARTITION_COLUMN = "table_part"
# Each task writes one file per partition. Above this task count, rebalance by partition before writing.
MAX_UNSORTED_WRITERS = 1000
# Approximate input size of a write task, as a multiple of a small task's input.
SMALL_TASKS_PER_WRITER = 4


class NotPublishedError(LookupError):
    """Raised when reading a table that has no published version."""


def _parse_partition_value(folder: str) -> str | None:
    return folder.partition(f"/{PARTITION_COLUMN}=")[2] or None


@dataclass(frozen=True)
class MergeDelta:
    """Merge-on-read changes accumulated since the last compaction.

    `rows` lists the folders of upserted rows, and `replaced` lists the folders of `key` values whose base
    rows were updated or deleted. `copied_bytes` tracks how much delta data merges have had to rewrite.
    """

    key: Sequence[str]
    rows: Sequence[str]
    replaced: Sequence[str]
    copied_bytes: int


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Readable as soon as it is staged, but visible to other readers only once published."""

    table: Table
    number: int
    schema: StructType
    folders: tuple[str, ...]
    notes: Mapping[str, object]
    division: str | None = None
    recent: MergeDelta | None = None

    @property
    def parts(self) -> set[str]:
        """The partition values that have a folder in this version."""
        return set(map(_parse_partition_value, self.folders)) - {None}

    def is_divided_by(self, part: Column) -> bool:
        """Return whether all rows are partitioned by the given expression."""
        return self.division == str(part) and not self.folders_outside(self.parts)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or those stored in the given partitions. Columns missing from older folders are null."""
        if partitions is not None:
            return self._read(self.folders_in(partitions), self.schema)
        return self.read_narrowed(lambda rows: rows)

    def read_narrowed(self, row_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the rows that pass `row_filter`, applying it before replaced rows are excluded."""
        base_df = row_filter(self.settled_rows())
        if self.recent is None:
            return base_df
        return row_filter(self.recent_rows()).unionByName(
            self._without_replaced(base_df)
        )

    @cached_property
    def _without_replaced(self) -> Callable[[DataFrame], DataFrame]:
        return build_exclusion_filter(self.replaced_keys())

    def settled_rows(self) -> DataFrame:
        """Read the base rows of all partitions, including rows superseded by later merges."""
        return self._read(self.folders, self.schema)

    def recent_rows(self) -> DataFrame:
        """Read the delta rows merged since the last compaction."""
        return self._read(self.recent.rows, self.schema)

    def replaced_keys(self) -> DataFrame:
        """Read the keys of base rows that merges have updated or deleted."""
        return self._read(
            self.recent.replaced,
            StructType([self.schema[name] for name in self.recent.key]),
        )

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.table.spark, schema)
        paths = [f"{self.table.location}/data/{folder}" for folder in folders]
        return self.table.spark.read.schema(schema).parquet(*paths)

    def folders_in(self, partitions: Collection[str]) -> list[str]:
        """Return the folders of the given partitions."""
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partitions
        ]

    def folders_outside(self, partitions: Collection[str]) -> list[str]:
        """Return the folders outside the given partitions, including unpartitioned folders."""
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partitions
        ]

    def time_note(self, name: str) -> datetime | None:
        """Parse a metadata value as a timestamp, or return None if it is not set."""
        value = self.notes.get(name)
        return datetime.fromisoformat(str(value)) if value else None

    def hiding(self, column: str) -> TableVersion:
        """Return a copy of this version whose schema omits a column used only for partitioning."""
        return replace(
            self, schema=StructType([f for f in self.schema if f.name != column])
        )

    def publish(self, **extra_notes) -> TableVersion:
        """Make this version visible to readers. Fails if another version was published since it was staged."""
        notes = {**self.notes, **extra_notes}
        manifest = {
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "division": self.division,
            "recent": self.recent and asdict(self.recent),
            "notes": notes,
        }
        manifest_json = json.dumps(manifest, default=datetime.isoformat)
        files.create_text_atomically(
            self.table.spark, self.table.pointer(self.number), manifest_json
        )
        return replace(self, notes=notes)


@dataclass(frozen=True)
class Table:
    """A versioned table identified by its storage location. It may not exist yet."""

    spark: SparkSession
    location: str

    def pointer(self, number: int) -> str:
        """Return the path of a version's manifest file."""
        return f"{self.location}/versions/{number:08d}.json"

    def version(self, number: int) -> TableVersion:
        """Load a current or historical published version. Version numbers start at 1."""
        manifest = json.loads(files.read_text(self.spark, self.pointer(number)))
        schema = StructType.fromJson(manifest["schema"])
        folders = tuple(manifest["folders"])
        delta = manifest.get("recent") and MergeDelta(**manifest["recent"])
        return TableVersion(
            self,
            number,
            schema,
            folders,
            manifest["notes"],
            manifest["division"],
            delta,
        )

    def current(self) -> TableVersion | None:
        """Return the latest published version, or None if there is none."""
        number = self.next_number() - 1
        return self.version(number) if number else None

    def next_number(self) -> int:
        """Return the next version number to publish."""
        manifest_names = files.list_names(self.spark, f"{self.location}/versions")
        return (
            int(manifest_names[-1].removesuffix(".json")) + 1 if manifest_names else 1
        )

    def read(self) -> DataFrame:
        """Read the latest published version."""
        current = self.current()
        if current is None:
            raise NotPublishedError(self.location)
        return current.read()

    def note(self, name: str):
        """Return a metadata value from the latest published version, or None if it is not set."""
        current = self.current()
        return current.notes.get(name) if current else None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the `batch_id` metadata shows that this micro-batch or a later one was published."""
        last_batch_id = self.note("batch_id")
        return last_batch_id is not None and last_batch_id >= batch_id

    def stage(
        self,
        rows: DataFrame,
        *,
        part: Column | None = None,
        keep: Sequence[str] = (),
        **notes,
    ) -> TableVersion:
        """Write rows as the next version, without publishing it.

        `part` is a partition expression yielding numbers or simple strings, so later versions can overwrite
        some folders and `keep` the rest. `notes` is metadata (timestamps or JSON values) published with the rows.
        """
        number = self.next_number()
        write_id = uuid4().hex
        path = f"{self.location}/data/{write_id}"
        if part is None:
            write_parquet(rows, path)
            return TableVersion(self, number, rows.schema, (*keep, write_id), notes)
        partitioned_df = rows.withColumn(PARTITION_COLUMN, part)
        if not is_small(
            rows, tasks=MAX_UNSORTED_WRITERS * SMALL_TASKS_PER_WRITER, once=True
        ):
            partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
        write_parquet(partitioned_df, path, PARTITION_COLUMN)
        new_folders = (
            f"{write_id}/{name}" for name in files.list_names(self.spark, path)
        )
        return TableVersion(
            self, number, rows.schema, (*keep, *new_folders), notes, str(part)
        )

    def replace(self, rows: DataFrame, **notes) -> TableVersion:
        """Overwrite the whole table and publish it. `rows` may be derived from the table itself."""
        return self.stage(rows, **notes).publish()

    def write_part(self, part: str, rows: DataFrame) -> str:
        """Write the rows of a single partition and return the folder to include in a version."""
        folder = f"{uuid4().hex}/{PARTITION_COLUMN}={part}"
        write_parquet(rows, f"{self.location}/data/{folder}")
        return folder

    def replace_part(self, part: str, rows: DataFrame) -> DataFrame:
        """Add or overwrite one partition, publish the new version, and return the partition's stored rows.

        Using a run or batch ID as the partition value makes appends idempotent.
        """
        current = self.current()
        other_folders, number = (
            (current.folders_outside([part]), current.number + 1)
            if current
            else ((), 1)
        )
        folders = (*other_folders, self.write_part(part, rows))
        return (
            TableVersion(self, number, rows.schema, folders, {}).publish().read([part])
        )

    def unused_folders(self) -> list[str]:
        """List the data paths not referenced by the current version, for retention cleanup between runs."""
        current = self.current()
        referenced = set(current.folders if current else ())
        if current and current.recent:
            referenced.update(current.recent.rows, current.recent.replaced)
        data_dir = f"{self.location}/data"
        unused_paths = []
        for write_id in files.list_names(self.spark, data_dir):
            names = files.list_names(self.spark, f"{data_dir}/{write_id}")
            partitions = [
                f"{write_id}/{name}"
                for name in names
                if name.startswith(f"{PARTITION_COLUMN}=")
            ]
            unused_paths += [
                f"{data_dir}/{folder}"
                for folder in partitions or [write_id]
                if folder not in referenced
            ]
        return unused_paths
