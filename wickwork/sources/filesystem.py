"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, with scheme and authority, so it is unambiguous on any node."""
        return self._files.makeQualified(self._root).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist.

        The listing is fetched from the JVM as one string, because a Py4J call per entry would slow
        down a long-running stream as entries accumulate.
        """
        if not self._files.exists(self._root):
            return []
        jvm = self.spark._jvm
        jvm_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._root)
        )
        paths = jvm.scala.Predef.genericWrapArray(jvm_paths).mkString("\0").split("\0")
        return sorted(path.rpartition("/")[2] for path in paths if path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not create {self.path_of(new_name)}")

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of a file or folder, including nested files."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/wickwork-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
