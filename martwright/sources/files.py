"""Utilities for small metadata files on any file system that Spark can write to."""

import json
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. Other file systems need a lock to prevent overwrites.
_rename_lock = threading.Lock()


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or ()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, or None, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._fs.makeQualified(self._root).depth()

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._root).getLength()

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size in bytes. The root may be a file.

        Unlike Spark's listings, includes empty files and names that start with a dot or underscore.
        """
        stack = [("", self._root)]
        while stack:
            prefix, folder = stack.pop()
            for status in self._fs.listStatus(folder):
                path = status.getPath()
                if status.isDirectory():
                    stack.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield prefix + path.getName(), status.getLen()

    def read_json(self, name: str):
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document) -> bool:
        return self.create(name, json.dumps(document, default=str).encode())

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _rename_lock:
            if not self._fs.exists(final_path) and self._fs.rename(
                temp_path, final_path
            ):
                return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(final_path):
            raise OSError(f"Could not create {self.path}/{name}")
        return False


class ScratchFolder(Folder):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/martwright-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


class Journal:
    """An append-only log of JSON documents, versioned from 1. The latest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._newest_seen = 0

    def newest(self) -> int:
        """Return the latest version, or 0 if the journal is empty.

        Lists the folder once. Later calls only probe for versions after the cached one.
        """
        version = self._newest_seen
        if not self._has(version):
            file_name = self._folder.last_name("[0-9]*.json")
            version = int(file_name.removesuffix(".json")) if file_name else 0
        while self._has(version + 1):
            version += 1
        self._newest_seen = version
        return version

    def _has(self, version: int) -> bool:
        return self._folder.exists(f"{version:010d}.json")

    def read(self, version: int):
        return self._folder.read_json(f"{version:010d}.json")

    def latest(self):
        """Return the latest document, or None if the journal is empty."""
        version = self.newest()
        return self.read(version) if version else None

    def add(self, version: int, document) -> bool:
        """Write a document. Return False if another writer already committed that version."""
        return self._folder.create_json(f"{version:010d}.json", document)

    def append(self, document) -> None:
        while not self.add(self.newest() + 1, document):
            continue
