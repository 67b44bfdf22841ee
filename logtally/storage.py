"""Directory listings and marker files on any file system that Spark can access.

This module handles only paths and small marker files. Data is always read and written by Spark.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``. Each must be a single segment, to prevent path traversal."""
    for name in names:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not a plain file name")
    return "/".join([folder.rstrip("/"), *names])


class Storage:
    """Wraps the session's Hadoop file systems. Permission and network errors always propagate."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = spark._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, path: str, new_path: str) -> None:
        """Rename a file. Raises ``FileExistsError`` if the destination already exists."""
        fs, source = self._locate(path)
        target = self._path(new_path)
        if fs.exists(target):
            raise FileExistsError(new_path)
        if not fs.rename(source, target):
            raise OSError(f"cannot move {path} to {new_path}")

    def write_marker(self, path: str, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_marker(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        buffer = self._jvm.java.io.ByteArrayOutputStream()
        io_utils = self._jvm.org.apache.hadoop.io.IOUtils
        io_utils.copyBytes(fs.open(hadoop_path), buffer, self._conf, True)
        return buffer.toString("UTF-8")

    def default_scratch_area(self) -> str:
        """Return the URI of Hadoop's temporary directory on the session's default file system."""
        fs, hadoop_path = self._locate(self._conf.get("hadoop.tmp.dir"))
        return fs.makeQualified(hadoop_path).toString()

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it if the block succeeds.

        On failure the directory is kept, so that a restart can recover from its contents.
        """
        scratch_dir = join(parent, f"scratch-{uuid4().hex}")
        self.make_folder(scratch_dir)
        yield scratch_dir
        fs, hadoop_path = self._locate(scratch_dir)
        fs.delete(hadoop_path, True)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
