"""File utilities built on the Hadoop FileSystem that Spark uses for a path: local, HDFS or cloud."""

import json
import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)
        self.uri = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = Location.__new__(Location)
        child._fs, child._path = self._fs, self._path.suffix(f"/{name}")
        child.uri = f"{self.uri}/{name}"
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> "Location":
        self._fs.mkdirs(self._path)
        return self

    def file_count(self) -> int:
        return self._fs.getContentSummary(self._path).getFileCount()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [status.getPath().getName() for status in matches]

    def fingerprint(self) -> str:
        """Return a string that changes when files at this path are added, removed or rewritten."""
        summary = self._fs.getContentSummary(self._path)
        modified = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)


class ScratchFolder(Location):
    """A temporary folder created under `parent` and deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillvoice-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class CommitLog:
    """A commit log stored in `folder` as one small JSON file per version, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)
        self._known = 0

    def read(self, version: int | None = None) -> dict | None:
        """Return the entry for `version`. Defaults to the latest, or None if the log is empty."""
        version = version or self._last_version()
        return json.loads(self._file(version).read_text()) if version else None

    def add(self, entry: dict) -> None:
        """Commit `entry` under its ``version``. Raises if another writer committed that version."""
        self._file(entry["version"]).create_text(json.dumps(entry, indent=1))
        log.info("published version %d in %s", entry["version"], self._folder.uri)

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        step = 1
        while self._file(self._known + step).exists():
            self._known, step = self._known + step, 2 * step
        while step := step // 2:
            if self._file(self._known + step).exists():
                self._known += step
        return self._known


def make_version_folder_name(version: int) -> str:
    """Return a unique folder name for one attempt at writing `version`. Names sort by version."""
    return f"{version:08d}-{uuid.uuid4().hex[:8]}"


def parse_version(name: str) -> int:
    """Extract the version from a name generated by `make_version_folder_name`."""
    return int(name.partition("-")[0])
