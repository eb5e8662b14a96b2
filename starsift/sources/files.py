"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.qualified` path to an Arrow file system and path for use on executors."""
    if qualified_path.startswith(("file:", "/")):
        return LocalFileSystem(), qualified_path.removeprefix("file:")
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", qualified_path), safe=":/@")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = path
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path. Without a scheme, executors would treat it as a local path."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def child(self, name: str) -> "Location":
        """Return the location of `name` in this directory."""
        return Location(self._spark, f"{self.path}/{name}")

    def children(self, holding: str) -> list[str]:
        """Return the sorted names of subdirectories that contain the file `holding`."""
        matches = (
            self._system.globStatus(
                self._to_path(f"{escape_glob(self.path)}/*/{holding}")
            )
            or ()
        )
        return sorted(match.getPath().toString().split("/")[-2] for match in matches)

    def names(self, prefix: str) -> list[str]:
        """List the names in this directory that start with `prefix`."""
        matches = (
            self._system.globStatus(
                self._to_path(f"{escape_glob(self.path)}/{escape_glob(prefix)}*")
            )
            or ()
        )
        return [match.getPath().getName() for match in matches]

    def signature(self) -> str:
        """Return a fingerprint based on file count, total size and, for a single file, modification time."""
        summary = self._system.getContentSummary(self._path)
        status = self._system.getFileStatus(self._path)
        return f"{summary.getFileCount()}-{summary.getLength()}-{status.getModificationTime() * status.isFile()}"

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file. Fails if the file already exists."""
        self._system.create(self._path, False).close()

    def zip_to(self, target: str) -> "Location":
        """Write all files under this directory to a new ZIP archive, which may be on another file system."""
        archive = Location(self._spark, target)
        java_zip = self._spark._jvm.java.util.zip
        with closing(
            java_zip.ZipOutputStream(archive._system.create(archive._path, False))
        ) as zip_stream:
            zip_stream.setLevel(java_zip.Deflater.NO_COMPRESSION)
            for name, path in self._files_under(self._path):
                zip_stream.putNextEntry(java_zip.ZipEntry(name))
                with closing(self._system.open(path)) as input_stream:
                    input_stream.transferTo(zip_stream)
        return archive

    def _files_under(
        self, directory: JavaObject, prefix: str = ""
    ) -> Iterator[tuple[str, JavaObject]]:
        for status in self._system.listStatus(directory):
            name = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self._files_under(status.getPath(), f"{name}/")
            else:
                yield name, status.getPath()

    def move_to(self, target: str) -> None:
        """Rename this file or directory."""
        if not self._system.rename(self._path, self._to_path(target)):
            raise OSError(f"cannot move {self.path} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Only intended for the current run's scratch directories."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)
