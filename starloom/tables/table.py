"""Versioned Parquet tables that write data first and then publish it atomically.

``mode("overwrite")`` deletes before it writes, and cannot read the table it replaces. Instead,
each load writes a new folder and then adds a numbered manifest listing the table's folders::

    <table>/data/write_id=<unique>/[year=2018/month=11/]part-*.parquet
    <table>/versions/0000000007.json

Readers use the latest version, so a failed or interrupted load has no visible effect. A version
also stores markers (``marks``), which record job progress and are committed with the data.

Files are never deleted. A table supports only one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import lookup, prefilter_by_batch_keys
from starloom.operators.ranking import last_per_key
from starloom.sources.filesystem import Folder
from starloom.sources.schemas import empty_dataframe
from starloom.tables.spec import TableSpec

Markers = Mapping[str, Any]
# Computes markers from the rows that a load has written.
MarkersFactory = Callable[[DataFrame], Markers]

WRITE_ID = "write_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_VERSION_FILE = "versions/{:010d}.json"


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. ``spec`` is None if the table is missing or dropped."""

    number: int = 0
    spec: TableSpec | None = None
    folders: list[str] = field(default_factory=list)
    marks: Markers = field(default_factory=dict)

    @classmethod
    def latest_in(cls, folder: Folder) -> "Version":
        """Read the latest version from a table's folder."""
        number = folder.last_number(_VERSION_FILE)
        if not number:
            return cls()
        manifest = json.loads(folder.read_text(_VERSION_FILE.format(number)))
        return cls(
            **manifest
            | {"spec": manifest["spec"] and TableSpec.from_json(manifest["spec"])}
        )

    @property
    def writes(self) -> int:
        """The number of distinct writes referenced by this version."""
        return len({folder.partition("/")[0] for folder in self.folders})


class Table:
    """A stored table. A *partition* is named by its path, such as ``year=2018/month=11``."""

    MAX_FOLDERS = 64

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        on_publish: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._on_publish = on_publish
        self._folder = Folder(spark, location)
        self.data_location = f"{self._folder.location}/data"

    def version(self) -> Version:
        """Return the latest published version."""
        return Version.latest_in(self._folder)

    def exists(self) -> bool:
        """Return whether the table has been created or loaded, and not dropped since."""
        return self.version().spec is not None

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest value of a marker, or ``default`` if it is not set."""
        return self.version().marks.get(name, default)

    def drop(self) -> None:
        """Drop the table and its markers, if it exists."""
        current = self.version()
        if current.spec is not None:
            self._publish(Version(current.number + 1))

    def clear(self) -> None:
        """Create an empty table, or truncate the existing one and keep its markers."""
        current = self._declared_version()
        self._publish(Version(current.number + 1, self.spec, marks=current.marks))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later loads."""
        return self._rows_in(
            _filter_by_partitions(self._declared_version().folders, partitions)
        )

    def append(
        self, rows: DataFrame, *, marks: Markers | MarkersFactory | None = None
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as written."""
        return self._exchange(self._declared_version(), [], rows, marks)

    def replace(
        self,
        rows: DataFrame,
        *,
        partitions: Collection[str] | None = None,
        marks: Markers | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        current = self._declared_version()
        self._exchange(
            current, _filter_by_partitions(current.folders, partitions), rows, marks
        )

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Compact the small files left by repeated appends into fewer, larger files."""
        self.replace(self.read(partitions), partitions=partitions)

    def compact_if_scattered(self) -> None:
        """Compact the smallest folders of each partition that has more than ``MAX_FOLDERS``.

        Beyond the two smallest, a folder is included only if the smaller ones total at least half
        its size. Small loads therefore do not trigger rewrites of large folders, and write
        amplification stays logarithmic.
        """
        current = self._declared_version()
        folders_by_partition = defaultdict(list)
        to_compact = []
        for folder in current.folders:
            folders_by_partition[_partition_of(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > self.MAX_FOLDERS:
                folder_sizes = sorted(
                    (self._folder.size(f"data/{f}"), f) for f in folders
                )
                total_size = 0
                for index, (size, folder) in enumerate(folder_sizes):
                    if index >= 2 and size > 2 * total_size:
                        break
                    to_compact.append(folder)
                    total_size += size
        if to_compact:
            self._exchange(current, to_compact, self._rows_in(to_compact), None)

    def partition(self, *values: Any) -> str:
        """Build the partition path for the given partition column values."""
        return "/".join(
            f"{column}={NULL_PARTITION if value is None else value}"
            for column, value in zip(self.spec.partition_by, values, strict=True)
        )

    def partitions(self) -> set[str]:
        """Return the partitions that contain data."""
        return {_partition_of(folder) for folder in self.version().folders}

    def touched_by(self, rows: DataFrame) -> set[str] | None:
        """Return the partitions present in ``rows``, or None (all) if there are none to prune."""
        if not (self.spec.partition_by and self.partitions()):
            return None
        partitions_df = rows.select(*self.spec.partition_by).distinct()
        return {self.partition(*values) for values in partitions_df.collect()}

    def unused_folders(self) -> list[str]:
        """List the orphaned data folders left by overwritten or failed loads, for cleanup."""
        unused = set(self._folders_of(f"{WRITE_ID}=*")) - set(self.version().folders)
        return sorted(f"{self.data_location}/{folder}" for folder in unused)

    def _declared_version(self) -> Version:
        current = self.version()
        if current.spec and not current.spec.has_files_like(self.spec):
            raise ValueError(
                f"{self._folder.location} holds other columns: {current.spec}"
            )
        return current

    def _exchange(
        self,
        current: Version,
        old_folders: list[str],
        rows: DataFrame,
        marks: Markers | MarkersFactory | None,
    ) -> DataFrame:
        """Write ``rows`` and publish a new version in which they replace ``old_folders``."""
        write_folder = f"{WRITE_ID}=w{uuid.uuid4().hex}"
        self._write(rows, f"{self.data_location}/{write_folder}")
        added = self._folders_of(write_folder)
        removed = set(old_folders)
        written_df = self._rows_in(added)
        marks = {
            **current.marks,
            **(marks(written_df) if callable(marks) else marks or {}),
        }
        retained = [folder for folder in current.folders if folder not in removed]
        self._publish(Version(current.number + 1, self.spec, retained + added, marks))
        return written_df

    def _rows_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.spec.columns)
        paths = (f"{self.data_location}/{folder}" for folder in folders)
        return self.spec.read_parquet(self.spark, *paths, basePath=self.data_location)

    def _write(self, rows: DataFrame, path: str) -> None:
        self.spec.write_parquet(rows, path)

    def _folders_of(self, write_glob: str) -> list[str]:
        pattern = "/".join(
            ["data", write_glob, *(f"{name}=*" for name in self.spec.partition_by)]
        )
        return [name.removeprefix("data/") for name in self._folder.matches(pattern)]

    def _publish(self, version: Version) -> None:
        self._folder.create_text(
            _VERSION_FILE.format(version.number), json.dumps(asdict(version))
        )
        if self._on_publish:
            self._on_publish(self)


class KeyedTable(Table):
    """A merge-on-read table that exposes the latest row per key, by the spec's ``latest_by``.

    A batch's keys are spread across the whole table, so merging on write would rewrite every
    file. Instead, an upsert appends the batch and readers deduplicate by key; filters on the key
    are still pushed down to the files. Small batches are compacted together, and are merged with
    the rest of the table only once they reach a comparable size.
    """

    MAX_FOLDERS = 16

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest row for each key."""
        version = self._declared_version()
        rows = self._rows_in(_filter_by_partitions(version.folders, partitions))
        return self._newest(rows) if version.writes > 1 else rows

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the latest row for each of the given keys, filtering before deduplication."""
        prefiltered_df = prefilter_by_batch_keys(super().read(), keys, self.spec.key)
        return self._newest(lookup(prefiltered_df, keys, self.spec.key, "semi"))

    def upsert(self, rows: DataFrame, *, marks: Markers | None = None) -> None:
        """Insert new keys and replace older rows in full. Replaying a batch is idempotent."""
        self.append(rows, marks=marks)
        self.compact_if_scattered()

    def _write(self, rows: DataFrame, path: str) -> None:
        """Write one row per key, so reads of a single-write table can skip deduplication."""
        super()._write(self._newest(self.spec.conform(rows)), path)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.spec.key, self.spec.latest_by)


def _filter_by_partitions(
    folders: list[str], partitions: Collection[str] | None
) -> list[str]:
    return [
        folder
        for folder in folders
        if partitions is None or _partition_of(folder) in partitions
    ]


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]
