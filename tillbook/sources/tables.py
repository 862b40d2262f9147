"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Plain Spark has no transactions: an overwrite deletes a table before writing the new one, and an
append exposes its files one by one. Each write therefore goes to a new folder, which becomes part
of the table once a small versioned manifest references it::

    sales/write=000002-5f0c/sale_year=2025/sale_month=3/part-00000.parquet
    sales/_manifests/000002.json

Files are never deleted or overwritten. Folders that the latest manifest no longer references are
left to the storage retention policy. A table supports one writer at a time and concurrent readers.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.cluster.files import HadoopFileSystem
from tillbook.functions.literals import create_dataframe
from tillbook.session import run_concurrently


@dataclass(frozen=True)
class Folder:
    """The output of one write, excluding partitions replaced by later writes.

    ``path`` is relative to the table unless the data is ``imported``. Imported data is stored
    externally and may contain rows from any partition.
    """

    path: str
    imported: bool = False
    partitions: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)

    def without(self, partitions: Sequence[str]) -> "Folder":
        """Return a copy with ``partitions`` marked as replaced."""
        affected = (
            set(partitions) if self.imported else set(partitions) & set(self.partitions)
        )
        return replace(self, replaced=sorted(affected.union(self.replaced)))

    @property
    def kept_partitions(self) -> set[str]:
        """The written partitions that have not been replaced."""
        return set(self.partitions).difference(self.replaced)


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table after a write, with the accumulated commit metadata in ``notes``."""

    version: int = 0
    folders: list[Folder] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class _VersionedLocation:
    """A storage location whose current contents are defined by its latest manifest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._newest = Manifest()

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    def manifest(self) -> Manifest:
        """Return the latest manifest. Its version is 0 if nothing has been written."""
        version, stride = self._newest.version, 1
        while stride:
            if self._files.exists(self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._newest = self._manifest_at(version)
        return self._newest

    def current_folders(self) -> list[str]:
        """List the folders holding exactly the current rows, for tools that read files directly."""
        paths = []
        for folder in self.manifest().folders:
            if folder.imported and folder.replaced:
                raise ValueError(
                    f"{folder.path} holds replaced rows of {self.path} too"
                )
            partitions = sorted(folder.kept_partitions) if folder.replaced else [""]
            paths += [
                f"{self._locate(folder)}/{name}".rstrip("/") for name in partitions
            ]
        return paths

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted folders, which can be deleted while no job is running."""
        used = {folder.path: folder for folder in self.manifest().folders}
        unused = []
        for name in self._files.partitions(self.path, ["write"]):
            partitions = used[name].replaced if name in used else [""]
            unused += [
                f"{self.path}/{name}/{partition}".rstrip("/")
                for partition in partitions
            ]
        return unused

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:06d}.json"

    def _manifest_at(self, version: int) -> Manifest:
        for candidate in (self._newest, Manifest()):
            if candidate.version == version:
                return candidate
        data = json.loads(self._files.read_text(self._manifest_path(version)))
        return Manifest(
            version, [Folder(**folder) for folder in data["folders"]], data["notes"]
        )

    def _locate(self, folder: Folder) -> str:
        return folder.path if folder.imported else f"{self.path}/{folder.path}"

    @staticmethod
    def _folder_after(previous: Manifest) -> Folder:
        return Folder(f"write={previous.version + 1:06d}-{uuid4().hex[:12]}")

    def _commit(
        self, previous: Manifest, folders: list[Folder], notes: dict[str, Any]
    ) -> None:
        manifest = Manifest(previous.version + 1, folders, previous.notes | notes)
        self._files.create_text(
            self._manifest_path(manifest.version), json.dumps(asdict(manifest))
        )
        self._newest = manifest


class Table(_VersionedLocation):
    """A Parquet table with a fixed schema. It reads as empty until the first write.

    Writes match columns by name, drop extra columns and commit the ``notes`` metadata atomically
    with the rows. Aggregate columns in ``notes`` are evaluated over the rows during the write.
    Columns in ``partition_by`` must be integers. Files are sorted by ``sort_by``, which enables
    data skipping for selective filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._sort_by = tuple(sort_by)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.manifest().folders)

    def only_grew_since(self, version: int) -> bool:
        """Check whether the table has been append-only since ``version``."""
        current = self.manifest().folders
        return all(folder in current for folder in self._manifest_at(version).folders)

    def added_since(self, version: int) -> DataFrame:
        """Read the rows appended after ``version`` without scanning older data."""
        if not self.only_grew_since(version):
            raise ValueError(
                f"Rows of {self.path} were replaced after version {version}"
            )
        existing = self._manifest_at(version).folders
        return self._scan(
            [folder for folder in self.manifest().folders if folder not in existing]
        )

    def start_from(self, parquet_path: str) -> None:
        """Initialize as a shallow clone of existing Parquet data, which is never modified."""
        self._commit(Manifest(), [Folder(parquet_path, imported=True)], {})

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table."""
        previous = self.manifest()
        self._write(previous, previous.folders, rows, notes)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(self.manifest(), [], rows, notes)

    def replace_partitions(
        self, partitions: Sequence[str], rows: DataFrame, **notes: Any
    ) -> None:
        """Atomically drop ``partitions`` (in :meth:`partition_name` format) and append ``rows``."""
        previous = self.manifest()
        pruned = (folder.without(partitions) for folder in previous.folders)
        retained = [
            folder for folder in pruned if folder.imported or folder.kept_partitions
        ]
        self._write(previous, retained, rows, notes)

    def compact(self, max_writes: int = 1) -> list[str]:
        """Compact partitions that span more than ``max_writes`` writes and return their names."""
        writes = Counter(
            p for folder in self.manifest().folders for p in folder.kept_partitions
        )
        if fragmented := sorted(
            name for name, count in writes.items() if count > max_writes
        ):
            rows = self.read().where(self.partition_name().isin(fragmented))
            self.replace_partitions(fragmented, rows)
        return fragmented

    def partition_name(self) -> Column:
        """Return each row's partition path, such as ``sale_year=2025/sale_month=3``."""
        return F.concat_ws(
            "/", *[F.expr(f"'{name}=' || {name}") for name in self.partition_by]
        )

    def in_partitions(self, partitions: Sequence[str]) -> Column:
        """Build a predicate matching rows in ``partitions`` (in :meth:`partition_name` format).

        Each column is also filtered individually to enable predicate pushdown on imported files.
        """
        predicate = self.partition_name().isin(*partitions)
        for name in self.partition_by:
            values = set(
                map(int, re.findall(rf"\b{name}=(-?\d+)", "/".join(partitions)))
            )
            predicate &= F.col(name).isin(sorted(values)) | F.isnull(name)
        return predicate

    def _write(
        self,
        previous: Manifest,
        retained: list[Folder],
        rows: DataFrame,
        notes: dict[str, Any],
    ) -> None:
        """Write ``rows`` to a new folder and commit it along with the ``retained`` folders."""
        folder = self._folder_after(previous)
        observation = Observation()
        rows = rows.selectExpr(
            *[
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
        )
        if self.partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if metrics := [
            v.alias(name) for name, v in notes.items() if isinstance(v, Column)
        ]:
            rows = rows.observe(observation, *metrics)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self._sort_by)
        rows.write.partitionBy(*self.partition_by).parquet(self._locate(folder))
        written = self._files.partitions(self._locate(folder), self.partition_by)
        observed = observation.get if metrics else {}
        self._commit(
            previous, [*retained, replace(folder, partitions=written)], notes | observed
        )

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        path_groups = defaultdict(list)
        for folder in folders:
            path_groups[folder.imported, tuple(folder.replaced)].append(
                self._locate(folder)
            )
        scans = []
        for (imported, replaced), paths in path_groups.items():
            options = {} if imported else {"basePath": self.path}
            rows = self.spark.read.load(paths, "parquet", self.schema, **options)
            if replaced:
                rows = rows.where(~self.partition_name().isin(*replaced))
            scans.append(rows.selectExpr(*self.schema.names))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_dataframe(self.spark, self.schema)
        )


class TableSet(_VersionedLocation):
    """Parquet tables replaced in one atomic commit, so readers never see mixed versions."""

    def replace(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Replace the entire set with ``tables``, writing them concurrently.

        A table that is slow to plan can be passed as a callable that returns its DataFrame.
        """
        previous = self.manifest()
        folder = self._folder_after(previous)

        def write_table(name: str) -> tuple[str, dict]:
            rows = tables[name]() if callable(tables[name]) else tables[name]
            rows.write.parquet(f"{self._locate(folder)}/{name}")
            return name, rows.schema.jsonValue()

        schemas = run_concurrently(
            self.spark, *[partial(write_table, name) for name in tables]
        )
        self._commit(previous, [folder], {"schemas": dict(schemas)})

    def read(self) -> dict[str, DataFrame]:
        """Read the tables from the latest commit, keyed by name."""
        manifest = self.manifest()
        return {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{self._locate(folder)}/{name}"
            )
            for folder in manifest.folders
            for name, schema in manifest.notes["schemas"].items()
        }
