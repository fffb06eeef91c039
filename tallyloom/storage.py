"""Filesystem utilities backed by the Hadoop filesystems configured in the Spark session."""

from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from copy import copy
from typing import Self

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any filesystem accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop("Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Self:
        return self._at(f"{self._path.toString()}/{name}")

    def hidden_sibling(self, suffix: str) -> Self:
        """Return the sibling ``.<name>.<suffix>``, which readers of the parent directory ignore."""
        parent, _, name = self.qualified_path.rpartition("/")
        return self._at(f"{parent}/.{name}.{suffix}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def qualified_path(self) -> str:
        """The fully qualified path without percent-encoding, as reported by file sources."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def is_empty(self) -> bool:
        return not (self.exists() and self._fs.listStatusIterator(self._path).hasNext())

    def children(self) -> list[str]:
        """Return the sorted child names of a small directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def stray_child(self, prefix: str) -> str | None:
        """Return a non-hidden child name that lacks ``prefix``, if any. Filtering runs in the JVM."""
        if not self.exists():
            return None
        partial_prefix_globs = (
            f"{prefix[:i]},{prefix[:i]}[!{prefix[i]}]*" for i in range(1, len(prefix))
        )
        pattern = "{" + ",".join([f"[!{prefix[0]}_.]*", *partial_prefix_globs]) + "}"
        unexpected_entries = self._fs.listStatus(
            self._path, self._hadoop("GlobFilter")(pattern)
        )
        return unexpected_entries[0].getPath().getName() if unexpected_entries else None

    def move_to(self, target: Self) -> None:
        """Move a file or directory within its filesystem. Retrying completes an interrupted move.

        A file overwrites an existing target. A directory is moved with a single rename if the
        target is missing or empty, and is merged into the target otherwise.
        """
        if not target.exists():
            self._fs.mkdirs(target._path.getParent())
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"could not move {self.uri} to {target.uri}")
        elif not self.is_folder():
            self._replace(target)
        else:
            if target.is_empty():
                # A mount point, or a directory with orphaned checksum files, cannot be replaced.
                with suppress(Py4JJavaError):
                    self._replace(target)
            for name in self.children():
                self.child(name).move_to(target.child(name))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path)) as stream:
            stream.write(text.encode())

    def touch(self) -> None:
        self._fs.create(self._path).close()

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and delete it when the application exits."""
        self._create_new_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def create_until_done(self) -> Iterator[None]:
        """Create this directory, which must not exist, and delete it if the block succeeds."""
        self._create_new_folder()
        yield
        self.remove()

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def _at(self, path: str) -> Self:
        location = copy(self)
        location._path = self._hadoop("Path")(path)
        return location

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _replace(self, target: Self) -> None:
        """Rename over a file or empty directory. The filesystem rejects a non-empty directory."""
        rename_enum = self._hadoop("Options").Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop("FileUtil").rename(self._fs, self._path, target._path, options)

    def _create_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark output directory has a ``_SUCCESS`` commit marker."""
    return Location(spark, f"{folder}/_SUCCESS").exists()
