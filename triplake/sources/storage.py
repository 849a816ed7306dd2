"""Small-file operations on any file system accessible to Spark, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a local disk, HDFS or an object store.

    Only a nonexistent path is treated as missing. All other storage errors propagate.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._file_system.globStatus(self._path) or []
        )

    def signature(self) -> str:
        """Return a signature of the file's modification time and size, used to detect rewrites."""
        status = self._file_system.getFileStatus(self._path)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def read_text(self) -> str | None:
        """Return the file's contents, or None if there is no such file."""
        if not self.is_file():
            return None
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
