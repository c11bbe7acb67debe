"""Directory operations on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or cloud storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries in this directory that match a glob pattern."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return [status.getPath().getName() for status in matches or ()]

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._files.globStatus(self._new_path(self._path, pattern)))

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this directory, failing if it already exists."""
        with closing(
            self._files.create(self._new_path(self._path, name), False)
        ) as stream:
            stream.write(text.encode())

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to this path if the ``with`` block succeeds."""
        self._require_absent()
        staging_path = self._new_path(
            self._path.getParent(), f"_drafts/{uuid.uuid4().hex}"
        )
        yield staging_path.toString()
        self._require_absent()
        if not self._files.rename(staging_path, self._path):
            raise OSError(f"could not rename {staging_path} to {self._path}")

    def new_subfolder(self, prefix: str) -> str:
        """Create a subdirectory with a unique random name and return its path."""
        path = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        return path.toString()

    @contextmanager
    def scratch_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a temporary ``new_subfolder`` and delete it on exit. No other path is ever deleted."""
        path = self.new_subfolder(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._new_path(path), True)

    def _require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
