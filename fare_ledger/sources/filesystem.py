"""Read and write small control files and move folders on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder of small text files or feeds, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._path, name))

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self._path}")

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def read(self, name: str) -> str:
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file or folder into ``target`` as ``new_name``, which must not already exist."""
        source = self._path_class(self._path, name)
        # A rename onto an existing folder would put the source inside it.
        if new_name in target:
            raise FileExistsError(f"{target._path} already holds {new_name}")
        if not self._files.rename(source, self._path_class(target._path, new_name)):
            raise OSError(f"cannot move {source} to {target._path}")

    def publish(self, name: str, text: str) -> None:
        """Write a file atomically. The file must not already exist."""
        target = self._path_class(self._path, name)
        temp_path = self._path_class(self._path, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target} was published by another writer")
