"""File utilities for the cluster's configured file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(self._path(root)).toString()

    def exists(self) -> bool:
        """Return whether the root path exists."""
        return self._system.exists(self._path(self.root))

    def names(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist."""
        if not self._system.exists(self._path(folder)):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def size(self) -> int:
        """Return the size in bytes of the root file, or of all files under the root folder."""
        return self._system.getContentSummary(self._path(self.root)).getLength()

    def make_folder(self, folder: str) -> None:
        """Create a folder if it does not exist."""
        if not self._system.exists(self._path(folder)):
            self._system.mkdirs(self._path(folder))

    def remove_at_exit(self) -> None:
        """Delete the root on exit. Use only for folders created by this application."""
        self._system.deleteOnExit(self._path(self.root))

    def remove(self) -> None:
        """Recursively delete the root. Use only for folders created by this application."""
        self._system.delete(self._path(self.root), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, folder: str, name: str, content: bytes) -> None:
        """Atomically create a new small file, so that readers never see a partial write."""
        temp_path = self._path(f"{folder}/_{uuid4().hex}")
        target_path = self._path(f"{folder}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has already published {folder}/{name}"
            )
