"""File I/O on shared storage. A file appears under its final name only once it is fully written."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """Driver-side access to a folder, using the same Hadoop file systems and credentials as Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._path_type(path)
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)

    @property
    def location(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield each file's name, modification time in milliseconds and size, using a paginated listing."""
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            if status.isFile():
                yield status.getPath().getName(), status.getModificationTime(), status.getLen()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, raising `FileExistsError` if it already exists."""
        temp_path = self._path_type(self._path, f".{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{self.location}/{name}")


def resolve_task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.location`, or a file under it, to a PyArrow file system and path for Python tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, posixpath.join(root, path)


@contextmanager
def publishing(
    filesystem: fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and then rename it, so a failed task never exposes a partial file."""
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    filesystem.move(temp_path, posixpath.join(folder, name))
