"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        path = self._class("org.apache.hadoop.fs.Path")(str(location))
        self.file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.file_system.makeQualified(path)

    def __str__(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self.path.toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def create(self) -> None:
        self.file_system.mkdirs(self.path)

    def entries(self, depth: int = 1) -> list[str]:
        """List the relative paths of all entries at ``depth``, plus any shallower files.

        The listing is transferred from the JVM as a single string, regardless of its size.
        """
        if not self.exists():
            return []
        statuses_to_paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths
        paths = self.path
        for _ in range(depth):
            paths = statuses_to_paths(self.file_system.listStatus(paths))
        serialized_paths = self._class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{serialized_paths[1:-1]}".split(f",{str(self).rstrip('/')}/")[1:]

    def names(self) -> list[str]:
        """List direct children, excluding hidden entries such as markers and temporary files."""
        return [name for name in self.entries() if not name.startswith(("_", "."))]

    def has_data(self) -> bool:
        return bool(self.names())

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self.file_system.getContentSummary(self.path).getLength()

    def read_note(self, name: str) -> str | None:
        """Read a small text file in the folder, or return None if it does not exist."""
        file_path = self.path.suffix(f"/{name}")
        if not self.file_system.exists(file_path):
            return None
        stream = self.file_system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        self.revise_note(f"{name}.draft", text)
        file_path = self.path.suffix(f"/{name}")
        if not self.file_system.rename(file_path.suffix(".draft"), file_path):
            raise OSError(f"could not publish {self}/{name}")

    def revise_note(self, name: str, text: str) -> None:
        """Create or overwrite a small text file in place. A failure may leave it truncated."""
        stream = self.file_system.create(self.path.suffix(f"/{name}"), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _class(self, name: str):
        # Looking up the fully qualified name takes one JVM call instead of one per package.
        return getattr(self._jvm, name)
