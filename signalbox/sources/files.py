"""Directory listing and small metadata files on any file system that Spark supports."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_TABLE_ENTRY_PATTERN = re.compile(r"_|\.spark-staging-|\..*\.crc$|part-|\w+=")
_VERSION_POINTER_FILE = "_edition"
_VERSION_DIRS = ("edition-a", "edition-b")


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._root = self._hadoop.Path(self.path)
        self._files = self._root.getFileSystem(self._settings)

    def _child(self, name: str):
        return self._hadoop.Path(self._root, name)

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self.exists() and self._files.getFileStatus(self._root).isFile()

    def has(self, name: str) -> bool:
        """Return whether the directory contains the named file or subdirectory."""
        return self._files.exists(self._child(name))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths under the directory that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def names_of(self, uris: Iterable[str]) -> set[str]:
        """Convert file URIs reported by Spark to paths relative to this directory."""
        root = self._files.makeQualified(self._root).toUri().getPath().rstrip("/")
        return {unquote(urlsplit(uri).path).removeprefix(f"{root}/") for uri in uris}

    def left_untouched(
        self, partitions: Collection[str], write: Callable[[], object]
    ) -> set[str]:
        """Run a dynamic partition overwrite and return the paths of any ``partitions`` it skipped.

        Spark replaces only the partitions for which it has rows.
        """
        pattern = f"{{{','.join(partitions)}}}/part-*"
        old_files = set(self.paths(pattern)) if partitions else set()
        write()
        unchanged_files = (
            old_files.intersection(self.paths(pattern)) if old_files else ()
        )
        return {file.rpartition("/")[0] for file in unchanged_files}

    def require_replaceable(self) -> None:
        """Raise if the directory has non-table entries, to avoid overwriting the wrong path."""
        entries = self._files.listStatus(self._root) if self.exists() else []
        for entry in entries:
            if not _TABLE_ENTRY_PATTERN.match(name := entry.getPath().getName()):
                raise FileExistsError(
                    f"will not replace {self.path}: {name} is no part of a table"
                )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not exist."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete a file or subdirectory that the caller created in this run."""
        self._files.delete(self._child(name), True)

    def remove_at_exit(self) -> None:
        """Mark this directory, newly created by the caller, for deletion on application exit."""
        self._files.deleteOnExit(self._root)

    def current_edition(self) -> str:
        """Return the last version path committed by ``new_edition``, or else the root path."""
        version = self.read_note(_VERSION_POINTER_FILE)
        return f"{self.path}/{version}" if version in _VERSION_DIRS else self.path

    @contextmanager
    def new_edition(self) -> Iterator[str]:
        """Yield a directory for a new version of several tables. Readers switch on success."""
        version_a, version_b = _VERSION_DIRS
        version = (
            version_b
            if self.read_note(_VERSION_POINTER_FILE) == version_a
            else version_a
        )
        yield f"{self.path}/{version}"
        self.write_note(_VERSION_POINTER_FILE, version)

    def read_note(self, name: str) -> str | None:
        """Read a metadata file written by ``write_note``, or return None if it does not exist."""
        temp_name = f"{name}.draft"
        # Outside HDFS, a crash can occur between deleting the old file and renaming the new one.
        if (
            not self.has(name)
            and self.has(temp_name)
            and self._read(temp_name).endswith("\n")
        ):
            self.rename(temp_name, name)
        return self._read(name).rstrip("\n") if self.has(name) else None

    def write_note(self, name: str, line: str) -> None:
        """Write a one-line metadata file so that readers see either the old or the new value."""
        temp_name = f"{name}.draft"
        self.write_bytes(temp_name, f"{line}\n".encode())
        overwrite = getattr(self._hadoop, "Options$Rename").OVERWRITE
        options = self._jvm.java.lang.reflect.Array.newInstance(overwrite.getClass(), 1)
        options[0] = overwrite
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._child(temp_name), self._child(name), options)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a small file."""
        stream = self._files.create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def _read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
