"""Small-file I/O on any file system that Spark is configured to use."""

from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# On a local file system, rename overwrites an existing file, so threads must not race on it.
_publish_lock = Lock()


@dataclass(frozen=True)
class Location:
    """A file or directory accessed via the Hadoop FileSystem API with the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: if the file already exists.
        """
        file_system = self._file_system
        temp_path = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")._path
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        with _publish_lock:
            if self.exists() or not file_system.rename(temp_path, self._path):
                file_system.delete(temp_path, False)
                raise FileExistsError(f"{self.path} was created by another writer")


class OwnedFolder:
    """A new, uniquely named temporary directory. This package never deletes other directories."""

    def __init__(self, parent: Location) -> None:
        self.location = parent / f"intermediate-{uuid4().hex}"
        self.location.make_folder()

    def remove(self) -> None:
        self.location._file_system.delete(self.location._path, True)

    def remove_at_exit(self) -> None:
        self.location._file_system.deleteOnExit(self.location._path)
