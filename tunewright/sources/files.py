"""Hadoop file system operations that Spark's readers and writers do not expose."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._files.makeQualified(self._entry(name)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus(self._entry(pattern)))

    def children(self, name: str) -> list[str]:
        """Return the sorted names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._entry(name))
        return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file. Fails if the file already exists."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(content)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry atomically. Fails if the target already exists."""
        target = self._entry(new_name)
        if self._files.exists(target):
            raise FileExistsError(self.path(new_name))
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._entry(name), target):
            raise OSError(
                f"Could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
