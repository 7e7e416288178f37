"""Folder listing and small-file I/O on any Hadoop file system configured for Spark."""

import codecs
import re
from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

# Each alias creates a FileSystem instance, which Hadoop would otherwise cache until JVM exit.
VIEWFS_NO_CACHE_OPTIONS = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
}
LOCAL_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a listed file or folder."""

    path: str
    name: str
    is_file: bool
    size: int
    modified_ms: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entries(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[FileEntry]:
    """List the entries of a folder that match a glob pattern, sorted by name.

    Filters a folder listing by name, because Hadoop's own globbing fails on names with a colon.
    """
    dir_glob, _, pattern = pattern.rpartition("/")
    if dir_glob:
        parents = [
            entry
            for entry in list_entries(spark, folder, dir_glob)
            if not entry.is_file
        ]
        return [
            entry
            for parent in parents
            for entry in list_entries(spark, parent.path, pattern)
        ]
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    entries = []
    for status in file_system.listStatus(hadoop_path, glob_filter):
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        entries.append(
            FileEntry(
                path,
                name,
                status.isFile(),
                status.getLen(),
                status.getModificationTime(),
            )
        )
    return sorted(entries, key=lambda entry: entry.name)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers may silently skip a file with this name."""
    return name.startswith((".", "_")) or name.endswith("._COPYING_")


def resolve_readable_path(
    spark: SparkSession, entry: FileEntry
) -> tuple[str, dict[str, str]]:
    """Return the path and reader options that let executors read a file in place.

    If Spark would skip or fail on the file name, it gets a safe alias in a ViewFs mount table.
    The alias keeps the extension, which determines the compression codec.
    """
    if not is_hidden(entry.name) and ":" not in entry.name:
        return entry.path, {}
    mount_table = uuid4().hex
    alias = f"{mount_table}.{re.sub('[^a-z0-9]', '', entry.name.rpartition('.')[2].lower())}"
    target = spark._jvm.org.apache.hadoop.fs.Path(entry.path).toUri()
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": target.toString(),
        **VIEWFS_NO_CACHE_OPTIONS,
    }
    # LocalFileSystem cannot build the checksum path for a file name containing a colon.
    if ":" in entry.name:
        options |= LOCAL_NO_CHECKSUM_OPTIONS
    return f"viewfs://{mount_table}/{alias}", options


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode("utf-8"))


class FileReader:
    """Reads individual files through the Hadoop API, bypassing Spark's file name restrictions."""

    def __init__(self, spark: SparkSession) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        java_io = spark._jvm.java.io
        self._settings = spark._jsc.hadoopConfiguration()
        self._codecs = hadoop.io.compress.CompressionCodecFactory(self._settings)
        self._location = hadoop.fs.Path
        self._decoded = java_io.InputStreamReader
        self._buffered = java_io.BufferedReader

    def _open(self, hadoop_path):
        file_system = hadoop_path.getFileSystem(self._settings)
        # LocalFileSystem cannot build the checksum path for a file name containing a colon.
        if ":" in hadoop_path.getName() and file_system.getScheme() == "file":
            file_system = file_system.getRawFileSystem()
        return closing(file_system.open(hadoop_path))

    def first_line(self, path: str) -> bytes | None:
        """Return the first line as Spark would read it, or ``None`` if the file is empty."""
        hadoop_path = self._location(path)
        codec = self._codecs.getCodec(hadoop_path)
        with self._open(hadoop_path) as raw_stream:
            stream = (
                raw_stream if codec is None else codec.createInputStream(raw_stream)
            )
            with closing(self._buffered(self._decoded(stream, "ISO-8859-1"))) as reader:
                line = reader.readLine()
        return (
            None
            if line is None
            else line.encode("ISO-8859-1").removeprefix(codecs.BOM_UTF8)
        )


class OwnedFolder:
    """A new folder created by this run, which only this run may delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder."""
        old_path, new_path = (
            self._location.suffix(f"/{part}") for part in (name, new_name)
        )
        if not self._file_system.rename(old_path, new_path):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        self._file_system.deleteOnExit(self._location)
