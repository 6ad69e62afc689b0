"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import posixpath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: list[str]) -> None:
    """Raise a single error listing all missing paths."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"tables not found: {', '.join(missing)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    names = (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, destination = _resolve_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(
        _resolve_path(spark, path)[1], destination
    ):
        raise FileExistsError(new_path)


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    temp_path = join(posixpath.dirname(path), f".{uuid4().hex}")
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; see ``create_bytes``."""
    create_bytes(spark, path, text.encode())


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = join(parent, f"{label}-{uuid4().hex}")
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
