"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class RootedFileSystem:
    """Hadoop file system wrapper that resolves paths relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        # Join the paths in the JVM: thousands of individual Py4J calls would take seconds.
        statuses = self._system.listStatus(path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        basenames = (line.rpartition("/")[2] for line in listing.splitlines())
        return sorted(name for name in basenames if not name.startswith(("_", ".")))

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        """Atomically create a small file. Raise `FileExistsError` if it already exists."""
        temp_path = f"{directory}/_{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._take_name(temp_path, f"{directory}/{name}")
        finally:
            self.remove(temp_path)

    def make_folder(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target} in {self.root}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller just created."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, directory: str) -> None:
        """Mark a directory the caller just created for deletion on application exit."""
        self._system.deleteOnExit(self._path(directory))

    def _take_name(self, temp_path: str, target: str) -> None:
        if self._system.getUri().getScheme() == "file":
            # A local rename would overwrite an existing target, whereas a hard link fails.
            local_files = (
                self._system.pathToFile(self._path(path))
                for path in (temp_path, target)
            )
            os.link(*(file.getPath() for file in local_files))
        elif self.exists(target) or not self._system.rename(
            self._path(temp_path), self._path(target)
        ):
            raise FileExistsError(f"{self.root}/{target}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _path(self, relative_path: str):
        return self._hadoop_path(f"{self.root}/{relative_path}")
