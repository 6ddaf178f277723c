"""Basic file operations on any file system that Spark can read: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self._text.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return other._canonical().startswith(self._canonical())

    def children(self) -> dict[str, float]:
        """Map each entry's name to its modification time in seconds. A missing directory has no entries."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> bool:
        """Write the file atomically unless it already exists. Return whether it was created."""
        temp_file = Location(self._spark, f"{self._text}.{uuid4().hex}.pending")
        temp_file.write_text(text)
        created = not self.exists() and self._system.rename(temp_file._path, self._path)
        if not created:
            temp_file.remove()
        return created

    def move_to(self, target: "Location") -> None:
        """Move this location to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created with a unique random name."""
        self._system.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._text)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def _canonical(self) -> str:
        uri = self._system.makeQualified(self._path).toUri()
        if uri.getScheme() == "file":
            uri = (
                getattr(self._spark._jvm, "java.io.File")(uri.getPath())
                .getCanonicalFile()
                .toURI()
            )
        return uri.toString().rstrip("/") + "/"
