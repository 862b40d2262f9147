"""File system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = self._hadoop("Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def passed_over(self, pattern: str) -> Iterator[tuple[str, int]]:
        """Yield the URI and size of each file at ``pattern`` that Spark's readers silently skip.

        Spark skips empty files and hidden files (names starting with ``_`` or ``.``). The
        ``_SUCCESS`` markers and ``.crc`` checksums created by Spark's writers are not reported.
        """
        for match in self._system.globStatus(self._path(pattern)) or []:
            for status in self._system.listStatus(match.getPath()):
                path, size = status.getPath(), status.getLen()
                name = path.getName()
                is_marker = name == "_SUCCESS" or name.endswith(".crc")
                if (name[0] in "_." or not size) and not is_marker and status.isFile():
                    yield self._path(path.toString()).toUri().toString(), size

    def partitions(self, folder: str, partition_cols: Sequence[str]) -> list[str]:
        """Return the sorted partition paths under ``folder``, such as ``year=2025/month=3``."""
        if not partition_cols:
            return [""]
        paths = self.matching(
            folder, "/".join(f"{column}=*" for column in partition_cols)
        )
        return sorted(
            "/".join(path.split("/")[-len(partition_cols) :]) for path in paths
        )

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under ``folder`` that match the glob ``pattern``."""
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        statuses = (
            self._system.globStatus(self._path(f"{escaped_folder}/{pattern}")) or []
        )
        return [status.getPath().toString() for status in statuses]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def copy_over(self, source: str, target: str) -> None:
        """Atomically overwrite the file ``target`` with a copy of ``source``."""
        source_path = self._path(source)
        target_path = self._system.makeQualified(self._path(target))
        temp_path = self._path(target_path.getParent(), f"_{uuid4().hex}.draft")
        conf = self._system.getConf()
        self._hadoop("FileUtil").copy(
            source_path.getFileSystem(conf),
            source_path,
            self._system,
            temp_path,
            False,
            conf,
        )
        rename_enum = self._hadoop("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(target_path.toUri(), conf)
        context.rename(temp_path, target_path, options)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
        folder = self._create_folder(parent, prefix)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` that is deleted on context exit."""
        folder = self._create_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _create_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        if not self._system.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")
        return folder
