"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store.

PySpark has no file system API, so this module calls Hadoop's through the JVM gateway. No other module does so.
"""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory path that may not exist yet. Handles listings and small metadata files, never table data."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    def absolute(self) -> "Folder":
        """Return this directory with a fully qualified URI, which resolves the same way on every node."""
        fs, path = self.resolve()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def entries(self) -> Iterator[tuple[str, int | None]]:
        """Yield each entry's name and size in bytes from a paginated listing. Subdirectories have size ``None``."""
        fs, path = self.resolve()
        listing = fs.listStatusIterator(path)
        while listing.hasNext():
            status = listing.next()
            yield status.getPath().getName(), (
                None if status.isDirectory() else status.getLen()
            )

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        fs, path = self.resolve()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename this directory or file to ``target``, which must not exist."""
        fs, path = self.resolve()
        _, target_path = target.resolve()
        if not fs.exists(target_path.getParent()):
            fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        fs, path = (self / temp_name).resolve()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())
        (self / temp_name).move_to(self / name)

    def read_note(self, name: str) -> str:
        fs, path = (self / name).resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this directory."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
