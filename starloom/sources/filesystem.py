"""Directory listing and small metadata file I/O on any file system configured in Spark."""

import uuid
from bisect import bisect

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString().rstrip("/")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path(""))

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._path(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in sorted order."""
        return [self._name(status) for status in self._glob(pattern)]

    def last_number(self, template: str) -> int:
        """Return the highest file sequence number, or 0 if no file exists.

        Files must be numbered consecutively from 1. Exponential search needs only a few existence
        checks, whereas the cost of a listing grows linearly with the number of files.
        """
        low, high = 0, 1
        while self.exists(template.format(high)):
            low, high = high, 2 * high
        candidates = range(low + 1, high)
        return low + bisect(
            candidates, False, key=lambda n: not self.exists(template.format(n))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file with :meth:`create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.location}/{name}")

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")


def require_absent(spark: SparkSession, location: str, names: list[str]) -> None:
    """Fail fast if any of a job's output folders already exists."""
    folder = Folder(spark, location)
    existing_names = [name for name in names if folder.exists(name)]
    if existing_names:
        raise FileExistsError(
            f"Output exists already in {location}: {', '.join(existing_names)}"
        )
