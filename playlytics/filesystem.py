"""Directory operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches ``path``, which may be a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with a scheme and no relative segments, so paths can be compared."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A randomly named temporary directory, deleted on application exit if not removed earlier."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "scratch"
    ) -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def keep_as(self, path: str) -> None:
        """Rename the directory to ``path``, which must not exist, and cancel its deletion on exit."""
        if not self._system.rename(
            self._location, _resolve_hadoop_path(self._spark, path)[1]
        ):
            raise OSError(f"Could not rename {self.path} to {path}")
        self._system.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
