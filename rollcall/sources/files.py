"""File format options and small-file I/O for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_TEXT_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Per-format options that preserve whitespace and newlines, and distinguish empty strings from null.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TEXT_OPTIONS,
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a local, HDFS or object-store path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._fs, self._root = resolve_hadoop_path(spark, path)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        temp_path = self._child(f".pending-{uuid.uuid4().hex}")
        target_path = self._child(name)
        self._write(temp_path, text.encode(), overwrite=False)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def rewrite(self, name: str, content: bytes) -> None:
        """Write `content` to a file, overwriting it if it exists."""
        self._write(self._child(name), content, overwrite=True)

    def _write(self, path: JavaObject, content: bytes, overwrite: bool) -> None:
        stream = self._fs.create(path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _child(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
