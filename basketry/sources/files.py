"""File metadata operations on any file system that Spark can access: local, HDFS or an object store."""

import posixpath
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import quote

from pyspark.sql import SparkSession

# Spark ignores files and folders whose names start with one of these prefixes.
HIDDEN_PREFIXES = ("_", ".")

_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing. ``uri`` is its path as Spark reports it, and ``modified_at`` is in UTC."""

    path: str
    uri: str
    is_folder: bool
    size: int
    modified_at: datetime

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def encode_path_component(name: str) -> str:
    """Percent-encode a name so that it is a single, non-hidden path component on every file system."""
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match.group()):02X}", quote(name, safe="")
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``. No method overwrites an existing file."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def any_match(self, pattern: str) -> bool:
        """Return whether the glob pattern matches any path."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def entries(self, folder: str, hidden: bool = False) -> list[FileEntry]:
        """List a folder's entries, sorted by name. Hidden entries are included only if ``hidden`` is true."""
        all_entries = (
            map(self._entry, self._fs.listStatus(self._path(folder)))
            if self.exists(folder)
            else []
        )
        return sorted(
            (
                entry
                for entry in all_entries
                if hidden or not entry.name.startswith(HIDDEN_PREFIXES)
            ),
            key=lambda e: e.name,
        )

    def names(self, folder: str) -> list[str]:
        """List a folder's sorted, non-hidden file names using a constant number of JVM calls.

        The names must have been encoded with :func:`encode_path_component`.
        """
        if not self.exists(folder):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        names = re.findall(
            rf"{re.escape(posixpath.basename(folder))}/([^/,}}]+)[,}}]", listing
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parent if needed."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically by writing to a hidden temporary file and then renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def _entry(self, status) -> FileEntry:
        path = status.getPath().toString()
        modified_at = _EPOCH + timedelta(milliseconds=status.getModificationTime())
        return FileEntry(
            path,
            self._path(path).toUri().toString(),
            status.isDirectory(),
            status.getLen(),
            modified_at,
        )


class TemporaryFolder:
    """A randomly named folder, deleted by :meth:`remove` or on exit. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/basketry-{uuid.uuid4().hex}"
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)
