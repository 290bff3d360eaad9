"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper providing file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.hadoop_path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI of the path."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def require_absent(self) -> None:
        """Raise `FileExistsError` if the path exists, so a job can fail fast."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to the folder, failing if the file already exists."""
        stream = self.file_system.create((self / name).hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: Folder) -> None:
        """Rename the folder to `target`, so readers of that path never see partial output."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the folder."""
        self.file_system.createNewFile((self / marker).hadoop_path)

    def subfolders(self) -> list[Folder]:
        """List the immediate subfolders, sorted by name."""
        entries = self.file_system.listStatus(self.hadoop_path)
        names = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return [self / name for name in names]

    def marked_children(self, marker: str) -> list[str]:
        """Return the sorted names of the subfolders that contain the marker file."""
        matches = self.file_system.globStatus((self / f"*/{marker}").hadoop_path) or []
        return sorted(status.getPath().getParent().getName() for status in matches)
