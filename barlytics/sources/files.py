"""Small-file I/O and folder listings on any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._location).toString()

    @property
    def mounted_path(self) -> str | None:
        """The absolute path on a local disk or shared mount, or None on other file systems."""
        uri = self._fs.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._location).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in name order, without fetching the others into Python."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move_to(self, target: "Folder") -> None:
        """Move the folder to `target`, which must not exist."""
        self._fs.mkdirs(target._location.getParent())
        self._rename(self._location, target._location)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise an error if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._child(name))

    def _child(self, name: str) -> Any:
        return self._location.suffix(f"/{name}")

    def _rename(self, source: Any, target: Any) -> None:
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}"
            )


class CommitLog:
    """An append-only log of numbered JSON files. The latest record is the current state."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the log is empty."""
        name = self.folder.last_name("*.json")
        return json.loads(self.folder.read_text(name)) if name else None

    def add(self, record: dict[str, Any], version: int | None = None) -> None:
        """Commit a new record. Pass `version` to fail if another writer already committed it."""
        if version is None:
            name = self.folder.last_name("*.json")
            version = int(name.removesuffix(".json")) + 1 if name else 1
        self.folder.add_text(f"{version:012d}.json", json.dumps(record, indent=2))


class VersionedOutput:
    """Output that a rerun replaces atomically.

    Each run writes to a new folder under `location` and publishes it with a single commit. Nothing
    is deleted or renamed, so a failed run leaves the previous version intact. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._root = Folder(spark, location)
        self._records = CommitLog(self._root / "published")

    def folders(self) -> list[str]:
        """Return the published base folder, then any increments. Empty before the first run."""
        return [f"{self._root.path}/{name}" for name in self._record()["folders"]]

    @contextmanager
    def publishing(self, amend: bool = False) -> Iterator[str]:
        """Yield a new path, published on success as a replacement or, if `amend`, an increment."""
        last_commit = self._record()
        version = last_commit["number"] + 1
        name = f"edition-{version}-{uuid.uuid4().hex[:12]}"
        yield f"{self._root.path}/{name}"
        folders = [*last_commit["folders"], name] if amend else [name]
        self._records.add({"number": version, "folders": folders}, version)

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded and failed runs, for retention cleanup."""
        commit = self._record()
        version_folders = (
            name for name in self._root.names() if name.startswith("edition-")
        )
        return [
            f"{self._root.path}/{name}"
            for name in version_folders
            if name not in commit["folders"]
            and int(name.split("-")[1]) <= commit["number"]
        ]

    def _record(self) -> dict[str, Any]:
        return self._records.last() or {"number": 0, "folders": []}


def published(spark: SparkSession, path: str) -> str:
    """Resolve `<output>` or `<output>/<name>` to the current version. Return other paths as is."""
    parent, _, name = path.rstrip("/").rpartition("/")
    current_paths = VersionedOutput(spark, path).folders()
    if not current_paths and parent and not parent.endswith((":", "/")):
        candidates = (
            f"{base}/{name}" for base in VersionedOutput(spark, parent).folders()
        )
        current_paths = [
            folder for folder in candidates if Folder(spark, folder).exists()
        ]
    if len(current_paths) > 1:
        raise ValueError(
            f"{path} has been amended, so no single folder holds all of it."
        )
    return current_paths[0] if current_paths else path
