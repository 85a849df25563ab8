"""Hadoop file system operations that Spark's readers and writers do not provide."""

import os
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def require(self, path: str) -> None:
        """Raise ``FileNotFoundError`` unless the path exists."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its scheme."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        self.require(path)
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def ends(self, path: str, head_size: int, tail_size: int) -> tuple[bytes, bytes]:
        """Read up to the first ``head_size`` and the last ``tail_size`` bytes of a file."""
        self.require(path)
        with closing(self._fs.open(self._path(path))) as stream:
            head = bytes(stream.readNBytes(head_size))
            stream.seek(max(self.size(path) - tail_size, 0))
            return head, bytes(stream.readNBytes(tail_size))

    def create(self, path: str, text: str) -> None:
        """Write a small new file. Raise if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(text, "utf-8"))

    def create_if_absent(self, path: str, text: str) -> bool:
        """Atomically create a small file unless it exists, and return whether it was created.

        On local disks and HDFS, only one of two concurrent calls succeeds. Object stores that
        rename by copying give no such guarantee.
        """
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        self.create(temp_path, text)
        rename_paths = self._path(temp_path), self._path(path)
        try:
            if self._fs.getUri().getScheme() != "file":
                return not self.exists(path) and self._fs.rename(*rename_paths)
            # A local rename would overwrite an existing target, whereas a hard link fails.
            os.link(
                *(
                    self._fs.pathToFile(hadoop_path).getPath()
                    for hadoop_path in rename_paths
                )
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(self._path(temp_path), False)

    def move_over(self, source: str, target: str) -> None:
        """Replace ``target`` by renaming ``source``, so readers never see a partial file."""
        if self.is_folder(target):
            raise IsADirectoryError(target)
        if self._fs.rename(self._path(source), self._path(target)):
            return
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = self._java_class("org.apache.hadoop.fs.FileContext")
        context_class.getFileContext(self._fs.getUri(), self._conf).rename(
            self._path(source), self._path(target), options
        )

    def link_blocks(self, sources: Sequence[str], target: str) -> bool:
        """Concatenate files into a new ``target`` without copying. Return False if unsupported."""
        self.create(target, "")
        paths = self._gateway.new_array(self._path, len(sources))
        for index, source in enumerate(sources):
            paths[index] = self._path(source)
        try:
            self._fs.concat(self._path(target), paths)
        except UnsupportedOperationException:
            return False
        return True

    @contextmanager
    def new_folder(self, parent: str, prefix: str, *, keep: bool) -> Iterator[str]:
        """Yield a unique folder path for the ``with`` block to write to.

        The folder is deleted on exit unless the block succeeds and ``keep`` is set. This class
        only ever deletes these folders and its own temporary files.
        """
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        succeeded = False
        try:
            yield folder
            succeeded = True
        finally:
            if not (succeeded and keep):
                self._fs.delete(self._path(folder), True)

    def _java_class(self, name: str):
        return getattr(self._gateway.jvm, name)
